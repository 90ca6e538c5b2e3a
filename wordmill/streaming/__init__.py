"""Streaming jobs: topics and drop folders in, consoles, folders and the keyed store out."""
