"""Median speeds over trailing years against all speeds of those years."""

from __future__ import annotations

import math
from collections import defaultdict


from meterline import feeds
from meterline.plans import metrics


def test_medians_of_pooled_months(spark, sf_mid):
    rows = metrics.trailing_year_median_speed(spark, sf_mid).collect()
    speeds, months = defaultdict(list), set()
    for r in metrics._cab_with_boroughs(spark, sf_mid).collect():
        months.add((r.dataset, r.month))
        if r.borough and r.speed is not None:
            speeds[(r.dataset, r.month, r.borough)].append(r.speed)
    assert {(r.dataset, r.month, r.borough) for r in rows} == {(*m, b) for m in months for b, _ in feeds.BOROUGHS}
    for r in rows:
        last = int(r.month[:4]) * 12 + int(r.month[5:]) - 1
        year = [f"{m // 12}-{m % 12 + 1:02}" for m in range(last - 11, last + 1)]
        held = sorted(v for month in year for v in speeds[(r.dataset, month, r.borough)])
        assert r.trips == len(held)
        if not held:
            assert r.median_speed is None
            continue
        target, reach = math.ceil(len(held) / 2), 0.01 * len(held)
        ranks = [i for i, v in enumerate(held, 1) if v == r.median_speed]
        assert ranks and ranks[0] - reach <= target <= ranks[-1] + reach


def test_a_month_is_replaced_alone(spark, sf_mid, tmp_path):
    path = str(tmp_path / "sketches")
    metrics.store_speed_sketches(spark, sf_mid, path)
    whole = {(r.dataset, r.month, r.borough): r.trips for r in spark.read.parquet(path).collect()}
    month = max(m for _, m, _ in whole)
    kept = {p: p.stat().st_mtime_ns for p in (tmp_path / "sketches").glob("month=*/*") if month not in str(p)}
    metrics.store_speed_sketches(spark, sf_mid, path, [month])
    assert {(r.dataset, r.month, r.borough): r.trips for r in spark.read.parquet(path).collect()} == whole
    assert kept == {p: p.stat().st_mtime_ns for p in (tmp_path / "sketches").glob("month=*/*") if month not in str(p)}
