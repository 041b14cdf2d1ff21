"""Operators over content tables: manifest, loaders, MAG merge, diagnostics, reports, accessions."""
