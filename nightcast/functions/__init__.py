"""Column expressions: parsing, text, dates, null-aware aggregates and the occupancy rules."""
