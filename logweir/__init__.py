"""Logweir: load, classify and analyse CDN access logs with PySpark."""

__version__ = "0.1.0"
