"""Structured Streaming jobs over the city A exports."""
