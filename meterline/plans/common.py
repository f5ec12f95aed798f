"""Inputs shared by the jobs: the trip tables, the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.operators.broadcast import bounded_broadcast
from meterline.sources import tables

# The zone lookup is a fixed dimension (a few hundred rows); it is broadcast
# only after its row count has been checked against this bound.
ZONES_MAX_ROWS = 100_000


def taxi_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.taxi_zones(spark, data_dir)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    z = tables.taxi_zones(spark, data_dir).select("location_id", "borough", "zone")
    return bounded_broadcast(z, ZONES_MAX_ROWS, key=tables.table_path(data_dir, tables.TAXI_ZONES))


def zone_boroughs(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """``<prefix>_id, <prefix>_borough`` for a join on one trip end."""
    z = zones(spark, data_dir)
    return z.select(F.col("location_id").alias(f"{prefix}_id"), F.col("borough").alias(f"{prefix}_borough"))


def named_zone_ids(zone_table: DataFrame) -> DataFrame:
    """Each zone name with the lowest id carrying it and how many ids do."""
    return (
        zone_table.where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.min("location_id").alias("location_id"), F.count(F.lit(1)).alias("ids"))
    )


def airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``airport, airport_id`` for the three airports, resolved by name.
    At most one row per airport name, so the result is broadcast."""
    names = [n for n, _ in feeds.AIRPORTS]
    ids = named_zone_ids(tables.taxi_zones(spark, data_dir)).where(F.col("zone").isin(*names))
    return F.broadcast(ids.select(F.col("zone").alias("airport"), F.col("location_id").alias("airport_id")))


def cab(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.cab_trips(spark, data_dir)


def hire(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hire_trips(spark, data_dir)


def literal_rows(spark: SparkSession, column: str, values, dtype: str = "string") -> DataFrame:
    """A one-column DataFrame of fixed values (output grids, not data)."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v).cast(dtype) for v in values])).alias(column))
