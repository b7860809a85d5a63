"""Structured Streaming loads over delivered lines."""
