"""Readers for the station catalog, from Parquet or from its source database."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import schemas

DATABASE_TABLE = "weather_stations"


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read ``station_id, station, location`` from a JDBC URL or ``<source>/stations.parquet``."""
    if str(source).startswith("jdbc:"):
        stations = _read_jdbc(spark, source)
    else:
        stations = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
            f"{source}/stations.parquet"
        )
    return stations.selectExpr(
        "bigint(id) AS station_id", "name AS station", "location AS location"
    )


def _read_jdbc(spark: SparkSession, url: str, num_partitions: int = 16) -> DataFrame:
    """Read the table in parallel, with one id range and connection per partition."""
    bounds_query = (
        f"(SELECT min(id) AS low, max(id) AS high FROM {DATABASE_TABLE}) id_range"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query).first()
    return spark.read.jdbc(
        url,
        DATABASE_TABLE,
        column="id",
        lowerBound=min_id or 0,
        upperBound=max_id or 0,
        numPartitions=num_partitions,
        properties={"fetchsize": "10000"},
    )
