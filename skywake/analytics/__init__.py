"""Track analytics: flights, movements, traffic, airspace usage and aircraft encounters."""
