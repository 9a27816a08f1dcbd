"""Structured Streaming jobs that incrementally update the books as files arrive."""
