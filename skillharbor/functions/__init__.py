"""Column expressions and row-level helpers used by the operators."""
