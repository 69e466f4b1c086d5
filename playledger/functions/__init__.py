"""Column expressions: identifier normalisers and keys, and reject checks."""
