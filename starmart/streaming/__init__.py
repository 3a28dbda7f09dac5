"""Structured Streaming jobs over monthly batch files as they land."""
