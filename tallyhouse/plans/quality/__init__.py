"""Cleansing, constraint checks and statistics."""
