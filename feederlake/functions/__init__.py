"""Column expressions: geometry, JSON feed values and display lookups."""
