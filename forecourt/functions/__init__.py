"""Column expressions for parsing, date arithmetic, exact price arithmetic and strings."""
