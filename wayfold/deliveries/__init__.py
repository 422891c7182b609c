"""Queries over raw elements that have not been loaded yet."""
