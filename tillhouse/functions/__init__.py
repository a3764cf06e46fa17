"""Column expressions for money, dates and manually entered text."""
