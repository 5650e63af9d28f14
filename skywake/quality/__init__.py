"""Data quality checks for feed health and the reliability of tracks and features."""
