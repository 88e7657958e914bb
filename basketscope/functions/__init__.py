"""Column expressions: measure parsing, code normalisation, calendar helpers."""
