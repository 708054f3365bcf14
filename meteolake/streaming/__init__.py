"""Structured Streaming jobs over bronze rows as they arrive."""
