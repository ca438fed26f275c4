"""Structured Streaming jobs. Each stores its checkpoint and results in one directory and resumes from it."""
