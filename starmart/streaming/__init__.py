"""Structured Streaming jobs over arriving sales, joined to static dimension tables."""
