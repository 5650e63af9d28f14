"""Star schema loading, maintenance and reporting."""
