"""Structured Streaming jobs that update the store as new files arrive."""
