"""Structured Streaming jobs that keep stored reports current."""
