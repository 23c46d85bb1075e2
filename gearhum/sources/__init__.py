"""Readers for the input sources: named tables, the raw record stream and file directories."""
