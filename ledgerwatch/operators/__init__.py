"""DataFrame operators: decoding, validation, scoring, shaping and reports."""
