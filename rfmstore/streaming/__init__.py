"""Structured Streaming jobs over arriving invoice lines and CSV export lines."""
