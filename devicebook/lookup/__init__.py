"""Building, refreshing, repairing and reading the lookup table."""
