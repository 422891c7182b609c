"""Data readers, writers and table storage."""
