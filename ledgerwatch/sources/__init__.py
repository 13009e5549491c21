"""Table and topic readers."""
