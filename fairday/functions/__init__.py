"""Column expressions: scoring, calendar parts, value cleaning and parsing."""
