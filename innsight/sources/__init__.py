"""Typed scans of the inputs, declared schemas and atomic table storage."""
