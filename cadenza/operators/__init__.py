"""Operators: DataFrames in, DataFrame (or fitted model) out."""
