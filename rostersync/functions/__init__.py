"""Column expressions for names, DNs, attributes, flags and dates, using only built-in Spark functions."""
