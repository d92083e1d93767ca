"""The layered warehouse: staging, a star schema with surrogate keys, and incrementally maintained data marts."""
