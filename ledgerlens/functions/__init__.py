"""Column expressions and code tables shared by the operators."""
