"""End-to-end runs and the versioned upsert of a stored MAG table."""
