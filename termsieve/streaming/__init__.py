"""Structured Streaming jobs that update stored tables as reviews and edits arrive."""
