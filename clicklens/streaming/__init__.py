"""Structured Streaming versions of the cleaning and live reports."""
