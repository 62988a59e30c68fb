"""Spark jobs for a discussion forum, its star-schema warehouse and a retail bank."""

__version__ = "0.1.0"
