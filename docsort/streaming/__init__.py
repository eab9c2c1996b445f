"""Structured Streaming jobs that classify pasted texts and uploaded files as they arrive."""
