"""Listening analytics, preference models and music recommendation on PySpark."""

__version__ = "0.1.0"
