"""Structured Streaming jobs over the raw incident and traffic tables."""
