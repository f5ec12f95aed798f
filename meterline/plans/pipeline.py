"""End-to-end runs over the raw files: conform, type, validate, clean.

``raw_to_clean_trips`` stores the conformed text of every feed first (the
stored table cuts the lineage, and a failed later step restarts from it),
then types and validates it, storing clean trips per feed partitioned by
month and one error log that points at each bad value by file and row.
"""

from __future__ import annotations

import json
from collections import OrderedDict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.operators import typing as typing_ops
from meterline.operators.conform import Registry, mapping_from_config
from meterline.operators.joins import join_groups
from meterline.operators.ordinals import ordinals_of
from meterline.plans import integrate
from meterline.session import checkpoint_root, output_path
from meterline.sources import raw_lines, tables
from meterline.sources.sinks import read_table_like, store, write_table

LOG_COLUMNS = ("dataset", "file", "row", "column", "value", "rule")


def conformed_errors(conformed: DataFrame, feed: str) -> DataFrame:
    """``dataset, file, line_no, column, value, rule`` of conformed text."""
    t = typing_ops.typed(conformed, feed)
    errs = typing_ops.typed_errors(t, feed, [F.col("source_file").alias("file"), "line_no"])
    return errs.select(F.lit(feed).alias("dataset"), "file", "line_no", "column", "value", "rule")


def locate(lines: DataFrame, errors: DataFrame) -> DataFrame:
    """Replace each entry's line number by its 0-based data-row number in its
    file.  The entries are checkpointed first; only blocks of lines holding
    an entry are ranked."""
    checkpoint_root(lines.sparkSession)
    errors = errors.checkpoint(eager=True)
    rows = ordinals_of(raw_lines.data_lines(lines).select("file_path", "line_no"), errors.select(F.col("file").alias("file_path"), "line_no"),
                       "file_path", "line_no", "row")
    return errors.join(rows.withColumnRenamed("file_path", "file"), ["file", "line_no"]).select(*LOG_COLUMNS)


def validate_integrated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed checks of the conformed rows of every feed, with each failing
    value located by file and 0-based data-row number."""
    parts = [conformed_errors(integrate.integrated(spark, data_dir, f), f) for f in feeds.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return locate(tables.trip_lines(spark, data_dir), out)


def raw_to_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of all four feeds to stored conformed tables, clean typed
    trips per feed and one error log; returns per feed and month the rows
    conformed, kept and rejected and the failing values."""
    lines = tables.trip_lines(spark, data_dir)
    headers = raw_lines.stored_headers(lines)
    return clean_lines(spark, data_dir, lines, output_path(spark, data_dir, "raw_to_clean"), headers)[0]


def clean_lines(
    spark: SparkSession, data_dir: str, lines: DataFrame, folder: str, headers: DataFrame
) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
    """Conform and clean ``lines``, whose files have these ``headers``, with the
    zones of ``data_dir``.  Stores ``conformed_<feed>``, ``clean_<feed>`` and
    ``error_log`` in ``folder``; returns their summary and each feed's stored
    conformed and clean rows."""
    tables_of = {}
    summaries = []
    log_path = f"{folder}/error_log"
    logs = []
    for feed in feeds.FEEDS:
        conformed = integrate.integrated(spark, data_dir, feed, lines=lines, headers=headers)
        stored = store(conformed, f"{folder}/conformed_{feed}", ("month",))
        t = typing_ops.typed(stored, feed)
        clean = store(typing_ops.valid_typed(t, feed), f"{folder}/clean_{feed}", ("month",))
        tables_of[feed] = (stored, clean)
        logs.append(conformed_errors(stored, feed))
        rows = stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        kept = clean.groupBy("month").agg(F.count(F.lit(1)).alias("kept"))
        summaries.append(
            join_groups(rows, kept, ["month"], "left").select(
                F.lit(feed).alias("dataset"), "month", "rows",
                F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
            )
        )
    log = logs[0]
    for x in logs[1:]:
        log = log.unionByName(x)
    log = locate(lines, log)
    write_table(log, log_path, ("dataset",))
    stored_log = read_table_like(log, log_path)
    per_month = stored_log.select("dataset", "file", "column").withColumn(
        "month", raw_lines.files.file_month("file")
    ).groupBy("dataset", "month").agg(F.count(F.lit(1)).alias("error_values"))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    summary = join_groups(summary, per_month, ["dataset", "month"], "left").select(
        "dataset", "month", "rows", "kept", (F.col("rows") - F.col("kept")).alias("rejected"),
        F.coalesce("error_values", F.lit(0)).cast("long").alias("error_values"),
    )
    return summary, tables_of


# A user mapping for any drifting feed, in its JSON form: target -> ordered
# sources, each a header name or a named derivation of several columns.
EXAMPLE_USER_MAPPING_JSON = """
{
  "pickup_time": [{"type": "column", "content": "tpep_pickup_datetime"},
                  {"type": "column", "content": "lpep_pickup_datetime"},
                  {"type": "column", "content": "pickup_datetime"},
                  {"type": "column", "content": "trip_pickup_datetime"}],
  "pickup_zone": [{"type": "column", "content": "pulocationid"},
                  {"type": "function", "content": {"func_name": "zone", "params": ["pickup_longitude", "pickup_latitude"]}},
                  {"type": "function", "content": {"func_name": "zone", "params": ["start_lon", "start_lat"]}}],
  "fare": [{"type": "column", "content": "fare_amount"}, {"type": "column", "content": "fare_amt"}],
  "tip": [{"type": "column", "content": "tip_amount"}, {"type": "column", "content": "tip_amt"}],
  "minutes": [{"type": "function", "content": {"func_name": "minutes", "params": ["tpep_pickup_datetime", "tpep_dropoff_datetime"]}},
              {"type": "function", "content": {"func_name": "minutes", "params": ["lpep_pickup_datetime", "lpep_dropoff_datetime"]}},
              {"type": "function", "content": {"func_name": "minutes", "params": ["pickup_datetime", "dropoff_datetime"]}},
              {"type": "function", "content": {"func_name": "minutes", "params": ["trip_pickup_datetime", "trip_dropoff_datetime"]}}],
  "paid_by": [{"type": "function", "content": {"func_name": "payment_name", "params": ["payment_type"]}}]
}
"""


def _minutes(start: Column, end: Column) -> Column:
    """Minutes between two times as files write them; NULL if either can't be read."""
    taken = end.try_cast("timestamp_ntz") - start.try_cast("timestamp_ntz")
    return F.round(taken.cast("long") / 60, 2)


#: What files have called the ways to pay, by the start of the text in lower case.
PAYMENT_NAMES = {
    "1": "card", "2": "cash", "3": "no charge", "4": "dispute", "5": "unknown", "6": "voided",
    "cr": "card", "ca": "cash", "cs": "cash", "no": "no charge", "di": "dispute", "un": "unknown", "vo": "voided",
}


def _payment_name(code: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in PAYMENT_NAMES.items() for x in pair])
    return F.try_element_at(names, F.substring(F.lower(F.trim(code)), 1, 2))


#: The functions that the example mapping names, besides ``zone``.
EXAMPLE_REGISTRY = Registry(dict(integrate.DEFAULT_REGISTRY.derivations))
EXAMPLE_REGISTRY.register_column("minutes", _minutes)
EXAMPLE_REGISTRY.register_column("payment_name", _payment_name)
EXAMPLE_USER_MAPPING = mapping_from_config(json.loads(EXAMPLE_USER_MAPPING_JSON, object_pairs_hook=OrderedDict))


def conform_with_mapping(spark: SparkSession, data_dir: str, mapping: Mapping[str, Sequence],
                         feed: str | None = None, registry: Registry = integrate.DEFAULT_REGISTRY) -> DataFrame:
    """Conform the files of one feed (or all files) with a caller's mapping."""
    lines = raw_lines.for_feed(tables.trip_lines(spark, data_dir), feed)
    return integrate.conform_lines(spark, data_dir, lines, mapping, registry)


def conform_with_user_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cab file conformed with a user mapping that mixes renamed sources, zones
    of coordinates and functions of its own."""
    parts = [conform_with_mapping(spark, data_dir, EXAMPLE_USER_MAPPING, f, EXAMPLE_REGISTRY).withColumn("dataset", F.lit(f))
             for f in feeds.CAB_FEEDS]
    return parts[0].unionByName(parts[1])
