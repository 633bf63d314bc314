"""Column expressions for strings, dates, numbers and probability vectors."""
