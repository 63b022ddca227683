"""Structured Streaming jobs that incrementally update tables as watch reports arrive."""
