"""Structured Streaming jobs over the movement landing folder."""
