"""The analytical queries: DataFrames in, DataFrames out."""
