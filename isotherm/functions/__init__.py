"""Scalar expression builders. Each takes Spark SQL (usually a column name) and returns Spark SQL."""
