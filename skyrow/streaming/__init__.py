"""Structured Streaming jobs over the landing area and the stored table."""
