"""Batch pipeline stages that transform landed snapshots into validated, clean and feature runs."""
