"""Structured Streaming jobs over landed payload folders."""
