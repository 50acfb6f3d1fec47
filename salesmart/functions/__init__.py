"""Column expressions, rule compilation and join helpers."""
