"""Structured Streaming jobs that incrementally update stored tables as POS files arrive."""
