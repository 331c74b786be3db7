"""Operators that prepare training text: extraction, counting, deduplication, mixing, packing."""
