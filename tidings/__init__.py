"""Batch and streaming sentiment and hashtag analytics for short public messages, built on PySpark."""

__version__ = "0.1.0"
