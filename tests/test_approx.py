"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meterline.operators import trips as trip_ops
from meterline.plans import metrics, trips


def _within_rank(values, got, q, tol=0.01):
    """``got`` is a value of the group whose 1-based rank lies within
    ``tol * n`` of ``ceil(q * n)``."""
    v = sorted(values)
    n = len(v)
    target = math.ceil(q * n)
    lo_rank = next(i for i, x in enumerate(v, start=1) if x == got)
    hi_rank = max(i for i, x in enumerate(v, start=1) if x == got)
    return lo_rank - tol * n <= target <= hi_rank + tol * n


def test_minute_quantiles_rank_error(spark, sf_mid):
    t = metrics._timed_cab(spark, sf_mid).where(F.col("minutes").isNotNull())
    groups = {}
    for r in t.select("dataset", "month", "minutes").collect():
        groups.setdefault((r.dataset, r.month), []).append(r.minutes)
    rows = metrics.approx_trip_minute_quantiles(spark, sf_mid).collect()
    assert len(rows) == len(groups)
    for r in rows:
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(groups[(r.dataset, r.month)], got, q)


def test_median_speed_rank_error(spark, sf_mid):
    exact = {(r.dataset, r.month, r.borough): r.median_speed for r in metrics.median_speed_rows(spark, sf_mid).collect()}
    speeds = {}
    for r in metrics._borough_trips(spark, sf_mid).where(F.col("speed").isNotNull()).collect():
        speeds.setdefault((r.dataset, r.month, r.borough), []).append(r.speed)
    approx = metrics.approx_median_speed(spark, sf_mid).collect()
    assert len(approx) == len(exact)
    for r in approx:
        k = (r.dataset, r.month, r.borough)
        if exact[k] is None:
            assert r.median_speed is None
        else:
            assert _within_rank(speeds[k], r.median_speed, 0.5)


def test_distinct_bases_relative_error(spark, sf_mid):
    v = trip_ops.valid_hire(spark.read.parquet(f"{sf_mid}/hire_trips.parquet"))
    exact = {(r.dataset, r.month): r.n for r in v.groupBy(F.col("feed").alias("dataset"), "month").agg(
        F.countDistinct(F.upper("dispatching_base_num")).alias("n")).collect()}
    got = {(r.dataset, r.month): r.bases for r in trips.approx_distinct_bases(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * max(n, 1)
