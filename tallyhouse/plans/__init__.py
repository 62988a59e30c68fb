"""Spark jobs, organized by domain.

A job is a function that takes ``(spark, source)`` and returns a DataFrame. Jobs that write tables
also take a ``target`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each
job's DataFrame transformations are defined alongside it, for reuse in other applications.
"""
