"""Values that ordinary months do not hold: NaN, huge quoted fields, NULL keys,
files without a header, months whose files are gone.  All rows are made up."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import text
from meterline.operators import distinct, typing
from meterline.operators.validate import non_negative, passes
from meterline.plans import integrate, metrics
from meterline.sources import raw_lines, tables

LINES = "file_path string, line_no long, line string"


def test_nan_is_not_a_valid_amount(spark):
    df = spark.createDataFrame([(math.nan,), (1.0,), (None,), (-1.0,)], "fare_amount double")
    assert [r[0] for r in df.select(passes(non_negative("fare_amount"))).collect()] == [False, True, True, False]


def test_amounts_too_large_to_store_are_rejected(spark):
    rule = next(r for r in feeds.CAB_RULES if r.column == "fare_amount")
    df = spark.createDataFrame([(1e17,), (math.inf,), (9e15,), (math.nan,)], "fare_amount double")
    assert [r[0] for r in df.select(passes(rule)).collect()] == [False, False, True, False]


def test_codes_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("B00013",), ("B00013\n",)], "code string")
    assert [r[0] for r in df.select(F.col("code").rlike(feeds.BASE_PATTERN)).collect()] == [True, False]


def test_long_quoted_field(spark):
    inner = 'x,""' * 50_000
    df = spark.createDataFrame([(f'a,"{inner}",b',)], "line string")
    assert df.select(text.csv_fields("line")).first()[0] == ["a", inner.replace('""', '"'), "b"]


@pytest.mark.parametrize("hash_first", [0, 1 << 60])
def test_repeat_counts_keep_null_groups(spark, scratch, hash_first):
    path = os.path.join(scratch, f"null-groups-{hash_first}")
    spark.createDataFrame([(None, 1)] * 3 + [("a", 1), ("a", 2)], "g string, x int").write.parquet(path)
    out = distinct.repeat_counts(spark.read.parquet(path), ["g"], ["x"], hash_first_min_bytes=hash_first)
    assert {tuple(r) for r in out.collect()} == {(None, 3, 1, 1), ("a", 2, 2, 0)}


def test_lines_of_a_file_without_header_are_reported(spark):
    rows = [("green_tripdata_2019-01.csv", 3, "1,2"), ("fhv_tripdata_2019-02.csv", 0, "A,b"), ("fhv_tripdata_2019-02.csv", 1, "3,4")]
    parsed = {r.file_path: r for r in raw_lines.parsed_lines(spark.createDataFrame(rows, LINES)).collect()}
    assert parsed["green_tripdata_2019-01.csv"].header is None
    assert parsed["green_tripdata_2019-01.csv"].fields == ["1", "2"]
    assert parsed["fhv_tripdata_2019-02.csv"].header == ["a", "b"]


def test_integrated_table_forgets_months_without_files(spark, scratch):
    folder = os.path.join(scratch, "gone-months")
    header = "Pickup_DateTime,DropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Dispatching_base_number,Dispatching_base_num"
    rows = [
        (f"fhv_tripdata_2018-0{m}.csv", n, header if n == 0 else f"2018-0{m}-01 00:00:00,,1,2,,,B0000{m}") for m in (1, 2) for n in (0, 1)
    ]
    path = os.path.join(folder, "trip_lines.parquet")
    spark.createDataFrame(rows, LINES).write.parquet(path)
    assert {r.month for r in integrate.integrate_fhv_files(spark, folder).collect()} == {"2018-01", "2018-02"}
    spark.createDataFrame(rows[2:], LINES).write.mode("overwrite").parquet(path)
    assert {r.month for r in integrate.integrate_fhv_files(spark, folder).collect()} == {"2018-02"}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_monthly_counts_do_not_read_the_zones(spark, sf_small):
    assert "Join" not in _plan(metrics.monthly_figures(spark, sf_small, include_boroughs=False).select("month", "trips"))


def test_airport_trips_are_filtered_before_the_join(spark, sf_small):
    plan = _plan(metrics._airport_trips(spark, sf_small))
    assert plan.index("Join Inner") < plan.index("pulocationid#", plan.index("Filter"))


def test_medians_see_months_that_land_later(spark, sf_small, scratch):
    folder = os.path.join(scratch, "later-months")
    spark.read.parquet(os.path.join(sf_small, "taxi_zones.parquet")).write.parquet(os.path.join(folder, "taxi_zones.parquet"))
    cab = spark.read.parquet(os.path.join(sf_small, "cab_trips.parquet"))
    months = sorted(r[0] for r in cab.select("source_file").distinct().collect())
    path = os.path.join(folder, "cab_trips.parquet")
    cab.where(F.col("source_file") != months[-1]).write.parquet(path)
    before = metrics.median_speed_rows(spark, folder).select("dataset", "month").distinct().count()
    part = os.path.join(scratch, "one-month")
    cab.where(F.col("source_file") == months[-1]).coalesce(1).write.parquet(part)
    for name in os.listdir(part):
        if name.startswith("part-"):
            shutil.copy(os.path.join(part, name), path)
    assert metrics.median_speed_rows(spark, folder).select("dataset", "month").distinct().count() == before + 1


def test_coordinates_are_counted_once_each(spark, scratch, sf_small):
    folder = os.path.join(scratch, "outliers")
    name = "green_tripdata_2014-01.csv"
    # Made-up coordinates: inside, zero, text, infinite, far away, short line.
    points = ["-73.98,40.75", "0,0.0", "x,NaN", "1e999,-0", " -73.98 ,80", ""]
    lines = ["Pickup_longitude,Pickup_latitude,a", *[f"{p},1" if p else "," for p in points]]
    rows = [(name, i, line) for i, line in enumerate(lines)] + [("yellow_tripdata_2009-01.csv", 0, "Start_Lon")]
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(folder, "trip_lines.parquet"))
    spark.read.parquet(os.path.join(sf_small, "zone_shapes.parquet")).write.parquet(os.path.join(folder, "zone_shapes.parquet"))
    found = integrate.legacy_coordinate_outliers(spark, folder)
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("green", "2014-01", "pickup_longitude", 6, 2, 2, 0),
        ("green", "2014-01", "pickup_latitude", 6, 3, 1, 1),
        ("yellow", "2009-01", "start_lon", 0, 0, 0, 0),
    }


def test_months_missing_from_a_file_name(spark, tmp_path, sf_small):
    cab = tables.cab_trips(spark, sf_small).withColumn("source_file", F.lit("trips.csv"))
    cab.write.parquet(f"{tmp_path}/cab_trips.parquet")
    tables.taxi_zones(spark, sf_small).write.parquet(f"{tmp_path}/taxi_zones.parquet")
    speeds = metrics.monthly_median_speed(spark, str(tmp_path)).collect()
    assert {r.month for r in speeds} == {None} and any(r.median_speed for r in speeds)
    assert any(r.median_speed for r in metrics.approx_median_speed(spark, str(tmp_path)).collect())
    assert metrics.zone_pair_travel_time(spark, str(tmp_path)).count() > 0
    assert sum(r.trips for r in metrics.airport_time_by_month(spark, str(tmp_path)).collect()) > 0


def test_a_fare_that_cannot_be_read_is_not_zero(spark):
    rows = [("12,50",), (" ",), (None,), (" 2.5 ",)]
    df = spark.createDataFrame(rows, "fare_amount string")
    assert [r[0] for r in df.select(typing.typed_column("yellow", "fare_amount")).collect()] == [None, 0.0, 0.0, 2.5]


def test_checked_rows_are_typed_once(spark, tmp_path):
    names = [*typing.KEYS, *feeds.YELLOW_MAPPING]
    held = [{}, {"fare_amount": " 2.5 ", "vendorid": "1.0"}, {"fare_amount": "-1"}, {"vendorid": "1.5"},
            {"trip_distance": "NaN"}, {"tpep_pickup_datetime": "soon"}, {"fare_amount": "-1"}, {"vendorid": " "}]
    numbers = ["0", "1", "2", "3", "4", "5", "2", None]  # one row comes twice, one has no number
    rows = [tuple({"line_no": n, **v}.get(c) for c in names) for n, v in zip(numbers, held)]
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in names)).write.parquet(f"{tmp_path}/rows")
    typed = typing.typed(spark.read.parquet(f"{tmp_path}/rows"), "yellow")
    valid, errors = typing.valid_typed(typed, "yellow"), typing.typed_errors(typed, "yellow", ["line_no"])
    assert sorted((r.line_no or "", r.vendorid or 0, float(r.fare_amount)) for r in valid.collect()) == [
        ("", 0, 0.0), ("0", 0, 0.0), ("1", 1, 2.5), ("3", 0, 0.0)]
    assert sorted((r.line_no, r.column, r.value) for r in errors.collect()) == [
        ("2", "fare_amount", "-1"), ("2", "fare_amount", "-1"), ("4", "trip_distance", "NaN"), ("5", "tpep_pickup_datetime", "soon")]
    # A filter would read each typed column from its text again.
    assert "Filter" not in _plan(valid) and "Filter" not in _plan(errors)
