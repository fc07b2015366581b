"""Column expressions: text cleaning, lenient parsing, calendar and exact money arithmetic."""
