"""Structured Streaming jobs over the raw trip feed."""
