"""Column expressions: missing-value tokens, number parsing and exact rounding."""
