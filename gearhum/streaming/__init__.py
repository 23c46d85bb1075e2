"""Structured Streaming jobs that drain a backlog or keep running, with exactly-once recovery."""
