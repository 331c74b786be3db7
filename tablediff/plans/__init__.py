"""Schema-level planning: which columns are compared, under which names and types."""
