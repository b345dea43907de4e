"""Structured Streaming versions of the sales rollups, validation and dormancy flags."""
