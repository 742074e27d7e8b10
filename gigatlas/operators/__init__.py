"""Operators: DataFrame transformations that implement the analysis logic."""
