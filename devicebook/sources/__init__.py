"""I/O for input tables, catalog tables, CSV staging and scratch storage."""
