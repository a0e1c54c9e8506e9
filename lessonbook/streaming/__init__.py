"""Streaming jobs over the check-in attempt stream."""
