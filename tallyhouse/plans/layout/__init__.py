"""Physical table layouts and their effect on joins and lookups."""
