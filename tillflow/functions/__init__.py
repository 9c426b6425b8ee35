"""Column-level helpers: hashing, parsing, text and money arithmetic."""
