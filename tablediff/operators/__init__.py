"""Comparison operators over aligned DataFrames."""
