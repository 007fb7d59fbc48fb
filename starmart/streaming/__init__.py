"""Structured Streaming loads that process each incoming file exactly once."""
