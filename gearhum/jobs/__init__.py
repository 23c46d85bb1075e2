"""Schedulable jobs that run against a workspace."""
