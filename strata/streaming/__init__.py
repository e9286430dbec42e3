"""Structured Streaming loads of arriving landing files."""
