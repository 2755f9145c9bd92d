"""Structured Streaming star loader and streaming jobs."""
