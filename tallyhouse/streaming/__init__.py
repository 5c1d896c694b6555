"""Structured Streaming jobs over the web traffic topic."""
