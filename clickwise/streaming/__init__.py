"""Structured Streaming versions of click cleaning and daily engagement."""
