"""Structured Streaming forms of the intake, deletes and live counts."""
