"""Column expressions: date parsing, identifier normalisation, type tests, metrics."""
