"""Operators that prepare text corpora for training language models.

Operators take and return DataFrames; ``queries`` applies them to a directory of tables. Nothing
else in the library depends on this subpackage. See ``README.md`` in this directory for usage.
"""
