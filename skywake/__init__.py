"""Skywake: aircraft broadcast telemetry on Spark, from raw snapshots to warehouse and models."""

__version__ = "0.1.0"
