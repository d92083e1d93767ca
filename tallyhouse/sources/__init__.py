"""Readers and writers for source tables, stored tables, files and external databases."""
