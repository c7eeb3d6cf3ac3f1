"""Column expressions: every rule that works on a single row."""
