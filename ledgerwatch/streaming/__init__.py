"""Structured Streaming: the monitoring job, fan-out, stream reports and loads."""
