"""Models trained on telemetry data with Spark SQL and MLlib."""
