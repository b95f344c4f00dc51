"""Batch jobs.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a folder of raw topics,
a folder of typed tables written by the ingest jobs, or ``kafka://host:port``. Jobs that write
data also take ``output``; without it they write to a temporary folder.

``sql/`` contains the DuckDB reference queries that the tests compare job results against.
"""
