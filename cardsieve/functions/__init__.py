"""Column expressions for amounts, times, text and file names, using only Spark SQL built-ins."""
