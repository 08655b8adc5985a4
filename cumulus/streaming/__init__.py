"""Structured Streaming jobs that keep the stored tables current as reports arrive."""
