"""Structured Streaming jobs that keep retention results current as rows arrive."""
