"""Structured Streaming jobs that keep staging, market and booking history current."""
