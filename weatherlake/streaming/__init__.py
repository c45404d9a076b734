"""Structured Streaming drains of the message log."""
