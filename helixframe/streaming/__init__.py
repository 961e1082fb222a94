"""Structured Streaming jobs that keep tables and summaries current as files arrive."""
