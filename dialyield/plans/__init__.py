"""Batch jobs.

Every job takes a session and a ``source`` (a directory of Parquet tables, or a mapping from table
name to catalogue table or DataFrame) and returns a DataFrame. Jobs that write tables also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory contains equivalent DuckDB reference queries for the tests to compare against.
"""
