"""Column expressions for parsing, service times, scales and geometry, using only Spark built-in functions."""
