"""Column expressions for dates, text, claim arrays, hashes and JSON validation."""
