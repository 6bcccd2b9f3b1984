"""Column expressions and aggregate builders shared by the operators."""
