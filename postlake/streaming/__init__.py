"""Structured Streaming jobs: change feeds, live counts and windows."""
