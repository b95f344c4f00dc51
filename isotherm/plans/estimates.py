"""Single-pass summaries of the readings, using sketches and partial aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import utc_day
from isotherm.operators.grouping import aggregate
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.sources.inputs import load_readings

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def approx_temp_quantiles_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each location's p5, p50 and p95 temperatures, which are robust to rare faults."""
    quantiles = aggregate(
        load_readings(spark, source),
        ["location"],
        "count(*) AS reading_count",
        f"percentile_approx(temp, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS p",
    )
    return quantiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95"
    )


def approx_active_stations(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct reporting stations per day and over a trailing seven-day window."""
    daily_sketches = aggregate(
        load_readings(spark, source),
        [f"{utc_day('ts')} AS own_day"],
        "count(*) AS n",
        f"hll_sketch_agg(station_id, {SKETCH_BITS}) AS sketch",
    )
    rolling_counts = aggregate(
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        ["date_add(own_day, age) AS day"],
        "max(n) FILTER (WHERE age = 0) AS reading_count",
        "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_stations",
        "hll_sketch_estimate(hll_union_agg(sketch, true)) AS week_stations",
    )
    return rolling_counts.filter("reading_count IS NOT NULL")


def approx_busiest_stations(
    spark: SparkSession, source: str, min_share: float = 0.0015
) -> DataFrame:
    """Return stations that account for at least ``min_share`` of all readings with a station id.

    Counts are partially aggregated before the shuffle, so they are exact and cost no more than
    a sketch would.
    """
    readings = load_readings(spark, source).filter(HAS_STATION_ID)
    counts = aggregate(readings, ["station_id"], "count(*) AS estimated_count")
    counts = counts.withColumn(
        "total_count", counts.agg(F.sum("estimated_count")).scalar()
    )
    return counts.filter(f"estimated_count >= {min_share}D * total_count")
