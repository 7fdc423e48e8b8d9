"""Declarative warehouse table definitions and the loads that keep them up to date."""
