"""Spark session setup for the CLI. The jobs themselves run on any session."""

import os

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing a megabyte of compressed JSON costs far more than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, then ``spark-submit``, then defaults."""
    overrides = list((settings or {}).items())
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    if conf.get("spark.master", "local").startswith("local"):
        conf.setIfMissing("spark.sql.shuffle.partitions", str(os.cpu_count()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
