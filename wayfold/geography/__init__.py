"""Spatial and network queries over the stored tables."""
