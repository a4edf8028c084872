"""Structured Streaming jobs that keep a warehouse current as files land."""
