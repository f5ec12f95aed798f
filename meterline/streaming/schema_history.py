"""The schema history of every feed, kept current while files land in any order.

The state of a feed is the list of its files with their headers.  A header that
arrives takes its place by month and file name; only its own row of the history and
that of the file after it change, and only these leave the state.  They are stored
by batch, which a replayed batch overwrites, and the history is each file's latest
row."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterline.functions import files, text
from meterline.plans.catalog import names_removed
from meterline.session import output_path, stream_checkpoint
from meterline.sources import tables
from meterline.streaming.jobs import _batch_partition, _read_or_empty, _run
from meterline.streaming.sources import table_stream

_REVISION = "dataset string, month string, file string, header string, before string"
_HISTORY = "dataset string, month string, file string, schema array<string>, removed array<string>, added array<string>"


def _place_files(key: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Revised rows of one feed: each new file and the one after it, with the header
    of the file before."""
    months, names, headers = state.get if state.exists else ([], [], [])
    held = {name: (month, header) for month, name, header in zip(months, names, headers)}
    new = set()
    for part in landed:
        for month, name, header in zip(part["month"], part["file"], part["header"]):
            new.add(name)
            held[name] = (month or "", max(header, held.get(name, ("", ""))[1]))
    order = sorted(held, key=lambda name: (held[name][0], name))
    state.update(([held[n][0] for n in order], order, [held[n][1] for n in order]))
    rows = [
        (key[0], held[name][0] or None, name, held[name][1], held[before or name][1])
        for before, name in zip([None, *order], order)
        if name in new or before in new
    ]
    yield pd.DataFrame(rows, columns=["dataset", "month", "file", "header", "before"])


def stream_schema_history(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Per feed, the header names added and removed from one file to the next, as
    raw lines arrive as a stream."""
    root = output_path(spark, data_dir, "stream_schema_history")
    lines = table_stream(spark, data_dir, tables.TRIP_LINES, tables.LINES_SCHEMA)
    landed = lines.where(F.col("line_no") == 0).select(
        files.file_dataset("file_path").alias("dataset"),
        files.file_month("file_path").alias("month"),
        F.col("file_path").alias("file"),
        F.col("line").alias("header"),
    )
    revised = landed.groupBy("dataset").applyInPandasWithState(
        _place_files,
        _REVISION,
        "months array<string>, names array<string>, headers array<string>",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_partition(f"{root}/revisions", batch_id))
        revisions = spark.read.schema(f"{_REVISION}, batch_id bigint").parquet(f"{root}/revisions")
        latest = revisions.where(F.col("batch_id") <= batch_id).groupBy("file").agg(
            F.max_by(F.struct("dataset", "month", "header", "before"), "batch_id").alias("r")
        )
        schema, before = text.header_names("r.header"), text.header_names("r.before")
        latest.select(
            "r.dataset", "r.month", "file", schema.alias("schema"),
            names_removed(before, schema).alias("removed"), names_removed(schema, before).alias("added"),
        ).write.mode("overwrite").parquet(f"{root}/history")

    writer = revised.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", stream_checkpoint(spark, data_dir, "schema_history")
    )
    _run(writer, available_now)
    return _read_or_empty(spark, f"{root}/history", _HISTORY)
