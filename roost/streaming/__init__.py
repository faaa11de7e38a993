"""Structured Streaming jobs that keep cleaned tables and marts current as data arrives."""
