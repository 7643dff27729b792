"""Log normalization, search, aggregation and pattern mining."""
