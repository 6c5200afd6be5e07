"""Structured Streaming jobs over landed daily weather."""
