"""Collect, store and analyse streams of social posts with PySpark."""

__version__ = "0.1.0"
