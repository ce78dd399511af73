"""Structured Streaming jobs: file drops, landed pages and record histories read incrementally."""
