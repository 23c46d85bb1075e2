"""Predefined end-to-end pipelines, called plans.

A plan takes a SparkSession and the input data directory, and returns a DataFrame.
All writes go to a new scratch workspace, so plans are isolated from each other and safe to run
against production data.
"""
