"""Structured Streaming jobs over the message log and landed reading files."""
