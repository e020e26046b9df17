"""Column expressions: timestamp arithmetic, geometry, codes, numbers, JSON and HTML."""
