"""Raw files that change, arrive late or hold faults.  All lines are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meterline.plans import catalog, rejected
from meterline.plans.refresh import _exact_sum, refresh_changed_months
from meterline.sources import tables
from meterline.streaming.schema_history import stream_schema_history
from tests.compare import rows_of

LINES = "file_path string, line_no long, line string"
HEADER = "Dispatching_base_num,Pickup_datetime,DropOff_datetime,PUlocationID,DOlocationID,SR_Flag"


def _file(month: str, *rows: str, name: str = "a") -> list[tuple]:
    return [(f"{name}/fhv_tripdata_{month}.csv", i, line) for i, line in enumerate([HEADER, *rows])]


def test_only_changed_months_are_written(spark, tmp_path, sf_small):
    folder = tmp_path / "out"

    def run(*held: list[tuple]) -> dict:
        lines = spark.createDataFrame([r for rows in held for r in rows], LINES)
        found = refresh_changed_months(spark, lines, sf_small, str(folder)).collect()
        stored = spark.read.parquet(f"{folder}/conformed_fhv").groupBy(F.col("month").cast("string")).count().collect()
        assert dict(map(tuple, stored)) == {r.month: r.rows for r in found if r.rows}
        return {r.month: (r.status, r.rows) for r in found}

    def files(month: str) -> dict:
        return {p: p.stat().st_mtime_ns for p in folder.glob(f"conformed_fhv/month={month}/*")}

    one, two, three = "B00001,,,1,2,", "B00002,,,1,2,", "B00003,,,1,2,"
    first = run(_file("2019-01", one, two), _file("2019-02", one), _file("2019-03", one), _file("2019-04", one))
    assert set(first.values()) == {("new", 2), ("new", 1)}
    kept = files("2019-01")
    # A line of equal length altered, a second file, a month whose data lines are gone, one without files.
    again = run(_file("2019-01", one, two), _file("2019-02", three), _file("2019-02", one, name="b"), _file("2019-03"), _file("2019-05", one))
    assert again == {"2019-01": ("unchanged", 2), "2019-02": ("changed", 2), "2019-03": ("changed", 0), "2019-05": ("new", 1)}
    assert kept and files("2019-01") == kept
    last = run(_file("2019-01", one, two), _file("2019-02", three), _file("2019-03"), _file("2019-05", one))
    assert last["2019-02"] == ("changed", 1) and last["2019-05"] == ("unchanged", 1)


def test_history_with_files_landing_late(spark, tmp_path):
    headers = {"2019-01": "a,b", "2019-02": "a,c", "2019-03": "a,b,b", "2019-04": "c", "2019-06": "c,d"}
    path = f"{tmp_path}/trip_lines.parquet"
    for months in (["2019-06", "2019-01"], ["2019-04"], ["2019-02", "2019-03"]):
        rows = [(f"{feed}_tripdata_{m}.csv", i, line) for feed in ("fhv", "green") for m in months for i, line in enumerate([headers[m], "1"])]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(path)
        found = stream_schema_history(spark, str(tmp_path))
        wanted = catalog.feed_schema_history(spark, str(tmp_path))
        assert rows_of([r.asDict() for r in found.collect()], wanted.columns) == rows_of([r.asDict() for r in wanted.collect()], wanted.columns)


def test_rejected_lines_go_back(spark, tmp_path, sf_small):
    rows = _file("2019-01", "B00001,2019-01-01 00:00:00,,1,2,", "B1,,,900,2,\r", "", "B00001,,,1,2,5")
    rows += _file("2019-02", "B00001,,,1,2,")
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/trip_lines.parquet")
    tables.zone_shapes(spark, sf_small).write.parquet(f"{tmp_path}/zone_shapes.parquet")
    found = rejected.return_rejected_lines(spark, str(tmp_path))
    assert [(r.line_no, r.line, r.faults) for r in found.sort("line_no").collect()] == [
        (2, "B1,,,900,2,\r", ["dispatching_base_num: pattern", "pulocationid: range"]),
        (4, "B00001,,,1,2,5", ["sr_flag: in_list"]),
    ]
    folder = os.path.dirname(found.inputFiles()[0].removeprefix("file://")).removesuffix("/lines")
    with open(f"{folder}/return/a/fhv_tripdata_2019-01.csv", newline="") as f:
        assert f.read() == f"{HEADER}\nB1,,,900,2,\r\nB00001,,,1,2,5\n"
    assert not os.path.exists(f"{folder}/return/a/fhv_tripdata_2019-02.csv")
    assert sorted((r.file[-11:-4], r.line_no) for r in spark.read.parquet(f"{folder}/kept_fhv").collect()) == [("2019-01", 1), ("2019-02", 1)]


def test_rows_and_log_are_joined_in_place(spark, tmp_path, sf_small):
    rows = rejected.store_bucketed(rejected.numbered_rows(spark, sf_small, "fhv"), str(tmp_path / "rows"), 4)
    log = rejected.store_bucketed(rows.select("file", "row", F.lit("x").alias("rule")).where("row = 1"), str(tmp_path / "log"), 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = rejected.drop_logged_rows(rows, log, rejected.KEYS)
        assert kept.count() == rows.where("row <> 1").count()
        assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_digest_sums_extreme_hashes_exactly(spark):
    values = [2**63 - 1, 2**63 - 1, 2**63 - 1, -(2**63), -1, 0, 2**32]
    total = spark.createDataFrame([(v,) for v in values], "v long").agg(_exact_sum(F.col("v"))).first()[0]
    assert total == sum(values)
