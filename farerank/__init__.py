"""Prepare, rank and evaluate flight search offers on Apache Spark."""

__version__ = "0.2.0"
