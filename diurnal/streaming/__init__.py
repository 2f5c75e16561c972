"""Structured Streaming jobs keeping profile tables current."""
