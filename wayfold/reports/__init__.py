"""Counts, rankings and estimates over the stored tables."""
