"""Column expressions: id parsing, URL parsing and local-time arithmetic."""
