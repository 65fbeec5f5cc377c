"""Column expressions for parsing and cleaning raw text. None of them raises on an invalid value."""
