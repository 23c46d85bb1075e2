"""Storage layer for job output: Parquet tables and scratch space on shared storage."""
