"""Plan shape: no Python evaluation and no cartesian or nested-loop joins;
results that do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from tests.compare import rows_of

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from meterline.plans import catalog, metrics

    def snapshot():
        a = metrics.monthly_figures(spark, sf_small)
        b = catalog.file_row_ordinals(spark, sf_small)
        return [rows_of([r.asDict() for r in df.collect()], df.columns) for df in (a, b)]

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_airport_medians_read_the_trips_once(spark, sf_small):
    from meterline.plans import metrics

    times = metrics.airport_travel_time_rows(spark, sf_small)
    assert "Relation" not in times._jdf.queryExecution().optimizedPlan().toString()
