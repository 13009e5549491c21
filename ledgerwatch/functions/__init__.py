"""Column expressions: decoding, event time, validation and scoring rules."""
