"""Endpoints, exactly-once batch appends and atomically published tables."""
