"""Structured Streaming jobs. Each can be restarted without losing or duplicating data."""
