"""Structured Streaming jobs over the store's change notifications."""
