"""The input tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside one data
folder.  Readers select only the columns a job needs, so the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_LINES = "trip_lines"
CAB_TRIPS = "cab_trips"
HIRE_TRIPS = "hire_trips"
TAXI_ZONES = "taxi_zones"
ZONE_SHAPES = "zone_shapes"

CAB_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("vendorid", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("ratecodeid", T.IntegerType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

HIRE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("sr_flag", T.IntegerType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def cab_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAB_TRIPS)


def hire_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HIRE_TRIPS)


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_LINES)


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXI_ZONES)


def zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_SHAPES)
