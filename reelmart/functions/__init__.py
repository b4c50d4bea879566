"""Column expressions for text cleaning, value parsing, date arithmetic and JSON parsing."""
