"""Reusable DataFrame operators: pure functions over DataFrames with column names as parameters."""
