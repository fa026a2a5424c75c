"""Column expressions over raw survey text."""
