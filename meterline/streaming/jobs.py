"""Continuous ingest jobs.

Each job can run as a long-lived stream (``trigger`` other than
``available_now``) or, as the ``(spark, data_dir)`` entry points do, process
everything that has arrived and stop; running it again later picks up only
new input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import trips as trip_ops
from meterline.plans.catalog import CATALOG_COLUMNS
from meterline.functions import files, text
from meterline.session import output_path, stream_checkpoint
from meterline.sources import tables
from meterline.streaming.sources import table_stream


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
        if q.exception() is not None:
            raise q.exception()
    return q


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """For complete-mode aggregates: every batch carries the whole result,
    so a replayed batch rewrites the same table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # no batch has produced the table yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------ trip counts
def monthly_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cab = table_stream(spark, data_dir, tables.CAB_TRIPS, tables.CAB_SCHEMA)
    hire = table_stream(spark, data_dir, tables.HIRE_TRIPS, tables.HIRE_SCHEMA)
    trips = (
        trip_ops.valid_cab(cab).select(F.col("feed").alias("dataset"), "month")
        .unionByName(trip_ops.valid_hire(hire).select(F.col("feed").alias("dataset"), "month"))
    )
    return trips.groupBy("dataset", "month").agg(F.count(F.lit(1)).alias("trips"))


def stream_monthly_trip_count(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Valid trips per feed and month, kept current as trip rows arrive.
    Counts live in checkpointed state; the result table is rewritten with
    the full counts after every batch."""
    path = output_path(spark, data_dir, "stream_monthly_trip_count")
    agg = monthly_count_stream(spark, data_dir)
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(path))
        .option("checkpointLocation", stream_checkpoint(spark, data_dir, "monthly_trip_count"))
    )
    _run(writer, available_now)
    return _read_or_empty(spark, path, "dataset string, month string, trips bigint")


# ---------------------------------------------------------- error log
def error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cab = table_stream(spark, data_dir, tables.CAB_TRIPS, tables.CAB_SCHEMA)
    hire = table_stream(spark, data_dir, tables.HIRE_TRIPS, tables.HIRE_SCHEMA)
    return trip_ops.cab_errors(cab).unionByName(trip_ops.hire_errors(hire))


def stream_validation_errors(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """The error log, appended as trip rows arrive (exactly-once file sink)."""
    path = output_path(spark, data_dir, "stream_validation_errors")
    writer = (
        error_stream(spark, data_dir)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", stream_checkpoint(spark, data_dir, "validation_errors"))
    )
    _run(writer, available_now)
    schema = "dataset string, source_file string, month string, column string, value string, rule string"
    return _read_or_empty(spark, path, schema)


# ----------------------------------------------------- clean / quarantine
def _batch_partition(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def stream_clean_trips(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Arriving cab rows split into the clean table (filled, money as exact
    cents) and a quarantine of the invalid rows as they arrived.  Each batch
    writes its own partition of both tables, so a replayed batch replaces
    its earlier attempt."""
    clean_path = output_path(spark, data_dir, "stream_clean_trips")
    quarantine_path = output_path(spark, data_dir, "stream_quarantine_trips")

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = trip_ops.flagged_cab(batch, "_ok").persist()
        try:
            clean = trip_ops.clean_cab(flagged, "_ok")
            clean.write.mode("overwrite").parquet(_batch_partition(clean_path, batch_id))
            flagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
                _batch_partition(quarantine_path, batch_id)
            )
        finally:
            flagged.unpersist()

    cab = table_stream(spark, data_dir, tables.CAB_TRIPS, tables.CAB_SCHEMA)
    writer = cab.writeStream.foreachBatch(write).option(
        "checkpointLocation", stream_checkpoint(spark, data_dir, "clean_trips")
    )
    _run(writer, available_now)
    clean_schema = trip_ops.clean_cab(spark.createDataFrame([], tables.CAB_SCHEMA)).schema
    return _read_or_empty(spark, clean_path, clean_schema).select(*trip_ops.CAB_CLEAN_COLUMNS)


def quarantined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    path = output_path(spark, data_dir, "stream_quarantine_trips")
    return _read_or_empty(spark, path, tables.CAB_SCHEMA).select(*tables.CAB_SCHEMA.fieldNames())


# ---------------------------------------------------------- file catalog
def stream_file_catalog(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """The file catalog kept current as raw lines arrive in any order.  Per
    file counts, bytes and header live in checkpointed state (one row per
    file); the catalog table is rewritten after every batch."""
    path = output_path(spark, data_dir, "stream_file_catalog")
    lines = table_stream(spark, data_dir, tables.TRIP_LINES, tables.LINES_SCHEMA)
    per_file = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
        (F.count(F.lit(1)) - 1).cast("long").alias("num_records"),
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("_header"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("file_path").alias("file"),
            files.file_dataset("file_path").alias("dataset"),
            files.file_month("file_path").alias("month"),
            "size_bytes",
            "num_records",
            text.header_names("_header").alias("schema"),
        ).write.mode("overwrite").parquet(path)

    writer = per_file.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", stream_checkpoint(spark, data_dir, "file_catalog")
    )
    _run(writer, available_now)
    schema = "file string, dataset string, month string, size_bytes bigint, num_records bigint, schema array<string>"
    return _read_or_empty(spark, path, schema).select(*CATALOG_COLUMNS)
