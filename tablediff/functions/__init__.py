"""Column expressions shared by all comparisons."""
