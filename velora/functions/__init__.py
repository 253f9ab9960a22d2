"""Column expressions of the cleaning rules."""
