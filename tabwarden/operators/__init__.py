"""Dataset-agnostic table operators that take DataFrames and column names."""
