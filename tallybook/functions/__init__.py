"""Column expressions for value-level and row-level bookkeeping rules."""
