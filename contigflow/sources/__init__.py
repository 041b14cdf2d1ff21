"""Reading tool output into content tables, file listings, sinks and versioned folders."""
