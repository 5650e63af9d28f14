"""I/O for landed files, timestamped runs, keyed tables and scratch storage."""
