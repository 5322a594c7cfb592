"""Column expressions for cleaning, strict JSON parsing, tokenization and timestamp arithmetic."""
