"""Structured Streaming jobs.

Every job takes ``(spark, source)``, and optionally an ``output`` folder and ``options``. By
default it processes all available data, stops, and returns the stored result. Calling it again
with the same ``output`` resumes from its checkpoint. With ``StreamOptions(every=...)`` it runs
until explicitly stopped.

``sql/`` contains the DuckDB reference query for each final result, which the tests compare against.
"""

from isotherm.streaming.job import StreamOptions

__all__ = ["StreamOptions"]
