"""Raw lines split by a stored error log: those that it names go back to whoever sent
them, the conformed rows of the others stay."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions.text import is_data_line
from meterline.operators.ordinals import row_ordinals
from meterline.operators.validate import drop_logged_rows
from meterline.plans import integrate, pipeline
from meterline.session import output_path
from meterline.sources import tables
from meterline.sources.sinks import write_line_files

KEYS = ("file", "row")
#: Buckets of the log and of the rows.  Equal numbers let them be joined in place.
BUCKETS = 64


def store_bucketed(df: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``df`` in buckets of its ``file`` and ``row``, as a table of the session's
    catalog.  Tables stored alike are joined on both without a shuffle."""
    name = f"rows_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    writer = df.repartition(buckets, *KEYS).write.mode("overwrite").bucketBy(buckets, *KEYS).sortBy(*KEYS)
    writer.option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def numbered_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Conformed rows of a feed with ``file`` and their place ``row`` among its data lines."""
    conformed = integrate.integrated(spark, data_dir, feed).withColumnRenamed("source_file", "file")
    return row_ordinals(conformed, "file", "line_no", "row")


def faults(log: DataFrame) -> DataFrame:
    """``file, row, faults`` of a log: its entries as ``column: rule`` in the order of
    the feed's columns."""
    places = [(feed, column, i) for feed, mapping in feeds.MAPPINGS.items() for i, column in enumerate(mapping)]
    order = F.create_map(*[x for feed, column, i in places for x in (F.lit(f"{feed}.{column}"), F.lit(i))])
    entry = F.struct(order[F.concat_ws(".", "dataset", "column")].alias("place"), F.concat_ws(": ", "column", "rule").alias("text"))
    grouped = log.groupBy(*KEYS).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return grouped.select(*KEYS, F.transform("entries", lambda e: e["text"]).alias("faults"))


def return_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_path, line_no, line, faults`` of every data line with an error.

    Stores the error log, the conformed rows that it doesn't name as ``kept_<feed>``,
    and for every raw file with such lines one to return: its header and those lines,
    unchanged and in order, at the same path below a folder of its own."""
    folder = output_path(spark, data_dir, "rejected_lines", uuid.uuid4().hex)
    log = store_bucketed(pipeline.validate_integrated_lines(spark, data_dir), f"{folder}/error_log")
    for feed in feeds.FEEDS:
        rows = store_bucketed(numbered_rows(spark, data_dir, feed), f"{folder}/conformed_{feed}")
        drop_logged_rows(rows, log, KEYS).write.parquet(f"{folder}/kept_{feed}")

    lines = tables.trip_lines(spark, data_dir)
    data = row_ordinals(lines.where(is_data_line("line_no", "line")), "file_path", "line_no", "row")
    found = data.join(faults(log).withColumnRenamed("file", "file_path"), ["file_path", "row"])
    found.select("file_path", "line_no", "line", "faults").write.parquet(f"{folder}/lines")
    rejected = spark.read.parquet(f"{folder}/lines")
    headers = lines.where("line_no = 0").join(rejected.select("file_path").distinct(), "file_path", "left_semi")
    write_line_files(headers.unionByName(rejected.drop("faults")), f"{folder}/return")
    return rejected
