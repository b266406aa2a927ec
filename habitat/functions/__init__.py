"""Column expressions: cleaning rules, display labels, document fields and their SQL text."""
