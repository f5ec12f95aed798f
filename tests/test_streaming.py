"""Streaming jobs: input arriving in two parts, with a stop in between, ends
with exactly the batch result; a rerun with no new input changes nothing."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.operators import trips
from meterline.plans import catalog
from meterline.sources import tables
from meterline.streaming import jobs
from tests.compare import rows_of


def _split_copy(spark, src_dir: str, dst_dir: str, name: str, part: int) -> None:
    """Write half of a table (by a stable hash of its rows) as a new file."""
    df = spark.read.parquet(tables.table_path(src_dir, name))
    h = F.abs(F.hash(*df.columns)) % 2
    df.where(h == part).coalesce(1).write.mode("append").parquet(tables.table_path(dst_dir, name))


def _same(a, b) -> None:
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols) == rows_of([r.asDict() for r in b.collect()], cols)


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    d = tempfile.mkdtemp(prefix="landing-")
    for name in (tables.CAB_TRIPS, tables.HIRE_TRIPS, tables.TRIP_LINES):
        _split_copy(spark, sf_small, d, name, 0)
    return d


def _second_half(spark, sf_small, landing):
    for name in (tables.CAB_TRIPS, tables.HIRE_TRIPS, tables.TRIP_LINES):
        _split_copy(spark, sf_small, landing, name, 1)


def test_raw_ingest_with_headers_arriving_late(spark, sf_small):
    """Lines split so that many data lines arrive before their header."""
    from meterline.plans import integrate
    from meterline.streaming import raw_ingest

    d = tempfile.mkdtemp(prefix="landing-raw-")
    spark.read.parquet(tables.table_path(sf_small, tables.ZONE_SHAPES)).write.parquet(
        tables.table_path(d, tables.ZONE_SHAPES))
    _split_copy(spark, sf_small, d, tables.TRIP_LINES, 0)
    early = raw_ingest.stream_raw_ingest(spark, d).collect()
    assert sum(r["waiting"] for r in early) > 0
    _split_copy(spark, sf_small, d, tables.TRIP_LINES, 1)
    summary = raw_ingest.stream_raw_ingest(spark, d)
    assert all(r["waiting"] == 0 for r in summary.collect())
    # Every data line is settled once, whichever batch its header came in.
    assert summary.groupBy().sum("rows").first()[0] >= sum(r["rows"] + r["waiting"] for r in early)
    assert raw_ingest.pending_lines(spark, d).count() == 0
    for feed in ("fhv", "green", "yellow"):
        _same(raw_ingest.conformed_rows(spark, d, feed), integrate.integrated(spark, sf_small, feed))
    again = raw_ingest.stream_raw_ingest(spark, d)
    _same(again, summary)


def test_flagged_trips_are_not_checked_again(spark, sf_small):
    cab = tables.cab_trips(spark, sf_small)
    odd = cab.limit(20).withColumns({"fare_amount": F.lit(None).cast("double"), "store_and_fwd_flag": F.lit(" Y ")})
    cab = cab.union(odd).union(cab.limit(5)).union(cab.limit(5).withColumn("trip_distance", F.lit(-1.0)))
    flagged = trips.flagged_cab(cab, "_ok").localCheckpoint()
    clean = trips.clean_cab(flagged, "_ok")
    assert sorted(map(str, clean.collect())) == sorted(map(str, trips.clean_cab(cab).collect()))
    rejected = flagged.where("NOT _ok").drop("_ok")
    assert rejected.count() >= 5 and rejected.exceptAll(cab).isEmpty()
    assert clean.count() + rejected.count() == cab.count()
    (condition,) = re.findall("Filter (.*)", clean._jdf.queryExecution().optimizedPlan().toString())
    assert "trip_distance" not in condition
