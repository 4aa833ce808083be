"""Column expressions used across the jobs: strict number parsing, tokenizing,
text decoding and the user-registered SQL functions."""
