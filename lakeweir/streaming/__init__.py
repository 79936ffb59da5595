"""Structured Streaming jobs. State is stored in lake tables, so late records are never dropped."""
