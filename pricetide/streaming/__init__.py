"""Structured Streaming jobs that keep card tables current as update files arrive."""
