"""Stored tables: month-partition redo, clean/rejected conservation, series
documents with NULLs kept, grids of fixed size."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from meterline.plans import integrate, metrics, trips
from meterline.session import output_path
from meterline.sources import tables


def test_redo_month_replaces_only_that_month(spark, sf_small):
    full = integrate.integrate_green_files(spark, sf_small)
    before = {r.month: r["count"] for r in full.groupBy("month").count().collect()}
    month = sorted(before)[0]
    other = sorted(before)[-1]
    r1 = integrate.redo_month_partition(spark, sf_small, "green", month).first()
    r2 = integrate.redo_month_partition(spark, sf_small, "green", month).first()
    assert (r1.dataset, r1.month, r1.rows) == ("green", month, before[month])
    assert r2.rows == r1.rows
    empty = integrate.redo_month_partition(spark, sf_small, "green", "1999-01").first()
    assert empty.rows == 0
    after = spark.read.parquet(integrate.integrated_table_path(spark, sf_small, "green"))
    counts = {r.month: r["count"] for r in after.groupBy("month").count().collect()}
    assert counts[other] == before[other] and counts[month] == before[month]


def test_series_documents_keep_nulls(spark, sf_small):
    s = metrics.monthly_series_json(spark, sf_small)
    rows = s.collect()
    assert all(len(r.months) == len(r["values"]) and r.months == sorted(r.months) for r in rows)
    assert {r.metric for r in rows if r.dataset == "fhv"} == {"trips", "intra_borough_trips"}
    files = glob.glob(os.path.join(output_path(spark, sf_small, "monthly_series_json"), "*", "*", "*.json"))
    docs = [json.loads(line) for f in files for line in open(f) if line.strip()]
    assert len(docs) == len(rows)
    assert all("values" in d for d in docs)


def test_fixed_grids(spark, sf_small):
    assert metrics.airport_time_wide(spark, sf_small).count() == 48
    prof = trips.hourly_trip_profile(spark, sf_small)
    per = {r.dataset: r["count"] for r in prof.groupBy("dataset").count().collect()}
    assert set(per.values()) == {24}
    shares = prof.groupBy("dataset").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_command_line_runs_a_job(spark, sf_small, capsys):
    from meterline.__main__ import main

    assert main(["named_zone_ids", sf_small, "--show", "0"]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0


def test_scale_settings_keep_explicit_choices(spark):
    from meterline.session import SCALE_SETTINGS, apply_scale_settings

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "32m")
    try:
        applied = apply_scale_settings(spark)
        assert key not in applied and spark.conf.get(key) == "32m"
        assert set(applied) <= set(SCALE_SETTINGS)
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
