"""Column expressions: text parsing, spatial predicates, space-time cells and SQL functions."""
