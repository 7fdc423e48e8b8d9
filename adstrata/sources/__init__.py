"""Data access for raw source tables and stored tables."""
