"""Conformed tables brought up to date after their raw files changed.

What the last run saw of each file is remembered as its line count and a digest of
its numbered lines.  Comparing these finds the months whose files are new, changed or
gone, and only their partitions are written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import files, text
from meterline.plans import integrate
from meterline.session import checkpoint_root
from meterline.sources import raw_lines
from meterline.sources.sinks import write_table
from meterline.streaming.jobs import _read_or_empty

_SEEN = "file_path string, dataset string, month string, lines bigint, rows bigint, digest array<string>, run int"


def _exact_sum(value: Column) -> Column:
    """The sum of longs as a decimal.  Its halves are added up as longs, which costs a
    fraction of adding decimals."""
    high, low = F.sum(F.shiftright(value, 32)), F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF)))
    return (high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(20,0)")).cast("decimal(38,0)")


def files_seen(lines: DataFrame) -> DataFrame:
    """One row per file of a known feed: its lines, data lines and digest, in one scan.
    The digest doesn't depend on the order in which lines are read."""
    digest = [_exact_sum(F.xxhash64(F.lit(seed), "line_no", "line")).cast("string") for seed in (1, 2)]
    seen = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text.is_data_line("line_no", "line")).alias("rows"),
        F.array(*digest).alias("digest"),
    )
    dataset, month = files.file_dataset("file_path"), files.file_month("file_path")
    return seen.select("file_path", dataset.alias("dataset"), month.alias("month"), "lines", "rows", "digest").where(
        F.col("dataset").isin(*feeds.FEEDS)
    )


def refresh_changed_months(spark: SparkSession, lines: DataFrame, zones_dir: str, folder: str) -> DataFrame:
    """Bring ``conformed_<feed>`` below ``folder`` up to date with ``lines``.

    Returns ``dataset, month, status, rows`` for every month that has a file now:
    ``new``, ``changed`` or ``unchanged`` since the last run, and the rows stored for
    it.  A month whose files are gone loses its rows.  What was seen is remembered
    last, so a run that fails is made up for by the next."""
    state = f"{folder}/files_seen"
    earlier = _read_or_empty(spark, state, _SEEN)
    run = (earlier.agg(F.max("run")).first()[0] or 0) + 1
    earlier = earlier.where(F.col("run") == run - 1)
    checkpoint_root(spark)
    now = files_seen(lines).checkpoint()

    old = earlier.select("file_path", *[F.col(c).alias(f"old_{c}") for c in ("dataset", "month", "lines", "digest")])
    both = now.join(old, "file_path", "full")
    same = F.col("lines").eqNullSafe(F.col("old_lines")) & F.col("digest").eqNullSafe(F.col("old_digest"))
    months = both.groupBy(F.coalesce("dataset", "old_dataset").alias("dataset"), F.coalesce("month", "old_month").alias("month")).agg(
        F.count("lines").alias("files"), F.count("old_lines").alias("old_files"), F.every(same).alias("same"), F.sum("rows").alias("rows")
    )
    status = F.when(F.col("old_files") == 0, "new").when(F.col("same"), "unchanged").otherwise("changed")
    # One row per feed and month, a few hundred a decade.
    found = months.select("dataset", "month", "files", status.alias("status"), F.coalesce("rows", F.lit(0)).alias("rows")).collect()
    stored = []
    for feed in feeds.FEEDS:
        path = f"{folder}/conformed_{feed}"
        stale = {r["month"]: r["rows"] for r in found if r["dataset"] == feed and r["status"] != "unchanged"}
        if stale:
            own = raw_lines.for_feed(lines, feed).where(files.file_month("file_path").isin(*stale))
            conformed = integrate.conform_lines(spark, zones_dir, own, feeds.MAPPINGS[feed])
            write_table(conformed, path, ("month",), dynamic=True)
            for month in (m for m, rows in stale.items() if rows == 0):
                write_table(conformed.drop("month").limit(0), f"{path}/month={month}")
        kept = _read_or_empty(spark, path, "month string").groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        stored.append(kept.select(F.lit(feed).alias("dataset"), "month", "rows"))
    write_table(now, f"{state}/run={run}")
    rows = reduce(DataFrame.union, stored)
    listed = spark.createDataFrame([(r["dataset"], r["month"], r["status"]) for r in found if r["files"]], "dataset string, month string, status string")
    return listed.join(rows, ["dataset", "month"], "left").select(
        "dataset", "month", "status", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
