"""Column expressions: text rules, hash keys and zone-free clock arithmetic."""
