"""Structured Streaming jobs: landed files are loaded, staged and rolled up as they arrive."""
