"""Structured Streaming jobs that keep keyed result tables current."""
