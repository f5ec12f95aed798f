"""Continuous conform-and-clean of raw lines as monthly files land.

Lines may arrive in any order and batch split, so a data line can come
before its file's header.  Every batch (idempotent per batch id):

1. stores its header lines in the header table;
2. takes its own data lines plus the pending lines of earlier batches whose
   header arrived in this batch, and conforms, types and validates those
   whose header is now known;
3. stores its lines still lacking a header as pending.

A pending line is therefore processed exactly once, in the batch its header
arrives in.  All tables are written as ``batch_id=<n>`` partitions that a
replayed batch overwrites, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import files, text
from meterline.operators import typing as typing_ops
from meterline.plans import integrate
from meterline.session import output_path, stream_checkpoint
from meterline.sources import raw_lines, tables
from meterline.streaming.jobs import _batch_partition, _read_or_empty, _run
from meterline.streaming.sources import table_stream

HEADER_SCHEMA = "file_path string, dataset string, month string, header_line string, header array<string>, batch_id bigint"
LINE_SCHEMA = "file_path string, line_no bigint, line string, batch_id bigint"


def _paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    root = output_path(spark, data_dir, "stream_raw_ingest")
    names = ["headers", "pending", "errors", *[f"conformed_{f}" for f in feeds.FEEDS],
             *[f"clean_{f}" for f in feeds.FEEDS]]
    return {n: f"{root}/{n}" for n in names}


def _process_batch(spark: SparkSession, data_dir: str, batch: DataFrame, batch_id: int) -> None:
    p = _paths(spark, data_dir)
    raw_lines.file_headers(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
        "overwrite").parquet(_batch_partition(p["headers"], batch_id))
    stored_headers = _read_or_empty(spark, p["headers"], HEADER_SCHEMA).where(F.col("batch_id") <= batch_id)
    first = stored_headers.groupBy("file_path").agg(F.min("batch_id").alias("header_batch"))
    known = stored_headers.join(first, "file_path").where(F.col("batch_id") == F.col("header_batch")).dropDuplicates(
        ["file_path"])

    data = batch.where(F.col("line_no") > 0).select("file_path", "line_no", "line")
    pending = (
        _read_or_empty(spark, p["pending"], LINE_SCHEMA)
        .where(F.col("batch_id") < batch_id)
        .join(known.where(F.col("header_batch") == batch_id).select("file_path"), "file_path", "left_semi")
        .select("file_path", "line_no", "line")
    )
    candidates = data.unionByName(pending)
    ready = candidates.join(known.select("file_path"), "file_path", "left_semi")
    waiting = data.join(known.select("file_path"), "file_path", "left_anti")
    waiting.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        _batch_partition(p["pending"], batch_id))

    headers = known.drop("batch_id", "header_batch")
    logs = []
    for feed in feeds.FEEDS:
        feed_headers = headers.where(F.col("dataset") == feed)
        conformed = integrate.conform_lines(
            spark, data_dir, raw_lines.for_feed(ready, feed), feeds.MAPPINGS[feed], headers=feed_headers
        )
        conformed.write.mode("overwrite").parquet(_batch_partition(p[f"conformed_{feed}"], batch_id))
        stored = spark.read.parquet(_batch_partition(p[f"conformed_{feed}"], batch_id))
        t = typing_ops.typed(stored, feed)
        typing_ops.valid_typed(t, feed).write.mode("overwrite").parquet(_batch_partition(p[f"clean_{feed}"], batch_id))
        logs.append(
            typing_ops.typed_errors(t, feed, [F.lit(feed).alias("dataset"), F.col("source_file").alias("file"),
                                              "line_no"])
        )
    log = logs[0]
    for x in logs[1:]:
        log = log.unionByName(x)
    log.write.mode("overwrite").parquet(_batch_partition(p["errors"], batch_id))


def stream_raw_ingest(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Conform and clean raw lines as they land; returns, per feed and
    month, the lines conformed, the clean rows and the rejected rows so far,
    with the lines still waiting for their file's header."""
    lines = table_stream(spark, data_dir, tables.TRIP_LINES, tables.LINES_SCHEMA)
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: _process_batch(spark, data_dir, batch, batch_id)
    ).option("checkpointLocation", stream_checkpoint(spark, data_dir, "raw_ingest"))
    _run(writer, available_now)
    return ingest_summary(spark, data_dir)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _paths(spark, data_dir)
    parts = []
    for feed in feeds.FEEDS:
        conformed = _read_or_empty(spark, p[f"conformed_{feed}"], "source_file string, line_no bigint, month string")
        clean = _read_or_empty(spark, p[f"clean_{feed}"], "source_file string, line_no bigint, month string")
        rows = conformed.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        kept = clean.groupBy("month").agg(F.count(F.lit(1)).alias("kept"))
        parts.append(rows.join(kept, "month", "left").select(
            F.lit(feed).alias("dataset"), "month", "rows", F.coalesce("kept", F.lit(0)).cast("long").alias("kept")))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    waiting = (
        pending_lines(spark, data_dir)
        .where(text.is_data_line("line_no", "line"))
        .groupBy(files.file_dataset("file_path").alias("dataset"), files.file_month("file_path").alias("month"))
        .agg(F.count(F.lit(1)).alias("waiting"))
    )
    return out.join(waiting, ["dataset", "month"], "full").select(
        "dataset", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "kept")],
        F.coalesce(F.col("rows") - F.col("kept"), F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting"),
    )


def conformed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """All conformed rows of a feed stored so far."""
    return spark.read.parquet(_paths(spark, data_dir)[f"conformed_{feed}"]).drop("batch_id")


def pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored while their file's header had not arrived; those whose
    header has arrived since have been processed in that header's batch."""
    p = _paths(spark, data_dir)
    pend = _read_or_empty(spark, p["pending"], LINE_SCHEMA)
    known = _read_or_empty(spark, p["headers"], HEADER_SCHEMA).select("file_path").distinct()
    return pend.join(known, "file_path", "left_anti")
