"""Storage I/O for input tables, raw files, published tables and scratch space."""
