"""Spark jobs for a nested movie collection and for ranking link graphs."""

__version__ = "0.1.0"
