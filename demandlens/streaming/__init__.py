"""Structured Streaming jobs over the live till feed."""
