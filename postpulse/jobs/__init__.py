"""Batch jobs that write or maintain stored tables."""
