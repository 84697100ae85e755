"""Column expressions for cell parsing, name normalization, game scoring and HTML parsing."""
