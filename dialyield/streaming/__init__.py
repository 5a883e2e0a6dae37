"""Structured Streaming jobs that update tables incrementally.

Dials can arrive weeks late and more than once, and each must be counted exactly once, so the jobs
use no watermark. Instead, seen IDs are stored in a table partitioned by week, and each micro-batch
is deduplicated against only the weeks it covers. A job restarted with the same ``output``
directory resumes from its checkpoint.

The ``sql`` directory holds plain DuckDB reference queries that the tests compare results against.
"""
