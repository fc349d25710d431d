"""Column-level helpers: parsing, rounding, text and ordering utilities."""
