"""Column expressions of the audit."""
