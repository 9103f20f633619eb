"""Structured Streaming jobs. Each runs continuously or once, and resumes from its checkpoint."""
