"""Structured Streaming jobs that incrementally update stored tables as lines and files arrive."""
