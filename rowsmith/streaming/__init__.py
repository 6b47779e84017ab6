"""Structured Streaming jobs over landing datashare lines (``rowsmith.streaming.datashare``)."""
