"""Structured Streaming jobs that keep aggregates current as files land."""
