"""Structured Streaming jobs (``jobs``) and versioned tables for idempotent sinks (``state``)."""
