"""Structured Streaming jobs that keep landed facts and derived tables current."""
