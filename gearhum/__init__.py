"""Ingest, correct and train models on wind turbine gearbox vibration data with Spark."""

__version__ = "0.1.0"
