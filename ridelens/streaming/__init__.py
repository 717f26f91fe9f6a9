"""Structured Streaming jobs over arriving booking rows and export files."""
