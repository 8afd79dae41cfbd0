"""Structured Streaming jobs over the usage feed and the copy event log."""
