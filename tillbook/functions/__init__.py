"""Column expressions for names, dates and money, using only built-in Spark functions."""
