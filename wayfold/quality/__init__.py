"""Queries that detect data quality issues in the stored map and suggest fixes."""
