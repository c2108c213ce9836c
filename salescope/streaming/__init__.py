"""Structured Streaming jobs that keep report tables current as export files arrive."""
