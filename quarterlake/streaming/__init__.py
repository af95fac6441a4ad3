"""Streaming jobs that incrementally update tables from change feeds and newly landed files."""
