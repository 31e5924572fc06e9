"""I/O for claim tables, incoming CSV files, scratch storage and updatable tables."""
