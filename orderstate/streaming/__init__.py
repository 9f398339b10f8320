"""Structured Streaming state machines for the ordered, keyed jobs."""
