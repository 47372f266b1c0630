"""Structured Streaming loads, which track processed files instead of a date watermark."""
