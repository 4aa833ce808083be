"""DataFrame -> DataFrame operators: relational, ranking, order statistics,
positional indexes, sampling, trends, text and per-partition extensions."""
