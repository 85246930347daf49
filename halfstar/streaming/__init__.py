"""Structured Streaming jobs that process incoming files, the rating feed and score requests."""
