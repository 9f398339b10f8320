"""Readers with declared schemas, validation and replayable streams."""
