"""Structured Streaming jobs over the four message topics."""
