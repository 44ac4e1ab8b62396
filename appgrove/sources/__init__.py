"""Readers of the raw exports and the table store for derived tables and models."""
