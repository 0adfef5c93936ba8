"""Readers and writers for table directories, CSV files, databases and shared scratch storage."""
