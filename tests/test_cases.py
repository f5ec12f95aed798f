"""Hand-computed cases: dirty values, the five-trip metric example, header
and CSV handling, zones, projection, schema changes and exact quantiles."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import text
from meterline.functions.projection import ZONE_PROJECTION
from meterline.operators import trips as trip_ops
from meterline.operators import zones
from meterline.operators.ordinals import row_ordinals
from meterline.plans.catalog import schema_history
from meterline.sources.tables import CAB_SCHEMA, HIRE_SCHEMA, SHAPES_SCHEMA


def _cab_row(**kw):
    row = {f.name: None for f in CAB_SCHEMA.fields}
    row.update(feed="yellow", source_file="yellow_tripdata_2019-01.csv",
               pickup_datetime=dt.datetime(2019, 1, 5, 8, 0))
    row.update(kw)
    return row


def _cab(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in CAB_SCHEMA.fields) for r in rows], CAB_SCHEMA)


def test_cab_dirty_values(spark):
    # Made-up dirty rows for the test.
    rows = [
        _cab_row(ratecodeid=99),
        _cab_row(payment_type=192),
        _cab_row(vendorid=3),
        _cab_row(fare_amount=-12.5, trip_distance=-1.0),  # two bad values, one row
        _cab_row(pulocationid=0), _cab_row(pulocationid=1), _cab_row(pulocationid=265), _cab_row(pulocationid=266),
        _cab_row(store_and_fwd_flag=" Y "),
        _cab_row(fare_amount=None, tip_amount=None),
        _cab_row(feed="green", ehail_fee=None),
    ]
    df = _cab(spark, rows)
    errors = {(r.column, r.value, r.rule) for r in trip_ops.cab_errors(df).collect()}
    assert errors == {
        ("ratecodeid", "99", "in_list"), ("payment_type", "192", "in_list"), ("vendorid", "3", "in_list"),
        ("fare_amount", "-12.50", "non_negative"), ("trip_distance", "-1.00", "non_negative"),
        ("pulocationid", "0", "range"), ("pulocationid", "266", "range"),
    }
    clean = trip_ops.clean_cab(df).collect()
    assert len(clean) == len(rows) - 6
    filled = [r for r in clean if r.tip_amount is None and r.feed == "yellow"]
    assert filled and all(float(r.fare_amount) == 0.0 for r in filled)
    assert [r.ehail_fee for r in clean if r.feed == "green"] == [0]
    assert [r.store_and_fwd_flag for r in clean if r.store_and_fwd_flag] == ["Y"]


def test_hire_dirty_values(spark):
    def row(**kw):
        r = {f.name: None for f in HIRE_SCHEMA.fields}
        r.update(feed="fhv", source_file="fhv_tripdata_2019-01.csv", pickup_datetime=dt.datetime(2019, 1, 1))
        r.update(kw)
        return tuple(r[f.name] for f in HIRE_SCHEMA.fields)

    # Made-up dirty rows for the test.
    df = spark.createDataFrame(
        [row(sr_flag=2), row(dispatching_base_num="\\N"), row(dispatching_base_num=" b00013 "),
         row(hvfhs_license_num="hv0003"), row(hvfhs_license_num="HV003")],
        HIRE_SCHEMA,
    )
    errors = sorted((r.column, r.value, r.rule) for r in trip_ops.hire_errors(df).collect())
    assert errors == [("dispatching_base_num", "\\N", "pattern"), ("hvfhs_license_num", "HV003", "pattern"),
                      ("sr_flag", "2", "in_list")]
    kept = [r.dispatching_base_num for r in trip_ops.clean_hire(df).collect()]
    assert "b00013" in kept


def test_five_trip_metrics(spark, tmp_path):
    """Five clean yellow trips in the 2019-01 file (zones 161, 162 Manhattan,
    17 Brooklyn, 132 JFK)."""
    base = dt.datetime(2019, 1, 5, 8, 0)
    spec = [(0, 10, 161, 162, 2.0, 10.0, 2.0), (10, 10, 162, 161, 4.0, 20.0, None),
            (20, 0, 161, 161, 1.0, 5.0, 0.0), (30, 40, 161, 132, 16.0, 55.0, 8.0), (60, None, 161, 17, 5.0, 10.0, 0.0)]
    rows = []
    for start, mins, pu, do, miles, fare, tip in spec:
        pick = base + dt.timedelta(minutes=start)
        drop = None if mins is None else pick + dt.timedelta(minutes=mins)
        rows.append(_cab_row(pickup_datetime=pick, dropoff_datetime=drop, pulocationid=pu, dolocationid=do,
                             trip_distance=miles, fare_amount=fare, extra=0.0, mta_tax=0.0, tolls_amount=0.0,
                             tip_amount=tip))
    d = tmp_path / "data"
    _cab(spark, rows).write.parquet(str(d / "cab_trips.parquet"))
    spark.createDataFrame([], HIRE_SCHEMA).write.parquet(str(d / "hire_trips.parquet"))
    zone_rows = [(i, "Manhattan" if i in (161, 162) else "Brooklyn" if i == 17 else "Queens",
                  {1: "Newark Airport", 132: "JFK Airport", 138: "LaGuardia Airport"}.get(i, f"z{i}"), None)
                 for i in range(1, 266)]
    spark.createDataFrame(zone_rows, "location_id int, borough string, zone string, service_zone string") \
        .write.parquet(str(d / "taxi_zones.parquet"))
    from meterline.plans import metrics

    f = metrics.monthly_figures(spark, str(d)).collect()[0]
    assert (f.trips, f.intra_borough_trips, f.total_receipts, f.avg_receipt) == (5, 3, 100.0, 20.0)
    assert f.cost_per_minute == pytest.approx(1.5) and f.avg_tip == pytest.approx(2.0)
    speeds = {r.borough: r.median_speed for r in metrics.median_speed_rows(spark, str(d)).collect()}
    assert speeds["Manhattan"] == pytest.approx(0.2)
    assert [speeds[b] for b in ("Brooklyn", "Queens", "Bronx", "Staten Island")] == [None] * 4
    air = metrics.airport_travel_time_rows(spark, str(d)).where(F.col("median_minutes").isNotNull()).collect()
    assert [(r.dataset, r.airport, r.hour, r.median_minutes) for r in air] == [("yellow", "JFK Airport", 8, 40.0)]
    assert metrics.airport_travel_time_rows(spark, str(d)).count() == 144


def test_csv_fields_and_header_names(spark):
    # Made-up lines covering quoting, empty fields and padding.
    df = spark.createDataFrame(
        [('a,"b,c",,"d""e"',), (" x , y ",), (",",), ('x,"unclosed',)], "line string"
    )
    got = [r.f for r in df.select(text.csv_fields("line").alias("f")).collect()]
    assert got == [["a", "b,c", "", 'd"e'], [" x ", " y "], ["", ""], ["x", '"unclosed']]
    h = spark.createDataFrame([(' "VendorID" , "Trip_type "\r',)], "line string")
    assert h.select(text.header_names("line")).first()[0] == ["vendorid", "trip_type"]
    crlf = spark.createDataFrame([("a,b\r",), ("a\r\r",)], "line string")
    assert [r[0] for r in crlf.select(text.strip_cr("line")).collect()] == ["a,b", "a\r"]


def _square(x0, y0, x1, y1):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_zone_cases(spark):
    shapes = spark.createDataFrame(
        [(10, 0, [_square(1, 1, 5, 5), _square(2, 2, 3, 3)]), (20, 0, [_square(4, 4, 7, 7)]),
         (30, 0, [[{"x": 8.0, "y": 1.0}, {"x": 12.0, "y": 1.0}, {"x": 8.0, "y": 5.0}, {"x": 8.0, "y": 1.0}]]),
         (30, 1, [_square(13, 1, 14, 2)])],
        SHAPES_SCHEMA,
    )
    grid = zones.zone_grid(shapes, 1.0)
    cases = [(1.5, 2.0, 10), (2.5, 2.5, None), (1.0, 3.0, None), (4.5, 4.5, 10), (11.0, 4.0, None),
             (13.5, 1.5, 30), (None, 3.0, None), (6.0, 6.0, 20), (3.0, 2.5, None), (100.0, 1.0, None)]
    pts = spark.createDataFrame(cases, "lon double, lat double, want int")
    out = zones.assign_zone(pts, "lon", "lat", "zone", grid, 1.0)
    assert out.count() == len(cases)
    for r in out.collect():
        assert r.zone == r.want, r


def test_coordinate_text(spark):
    df = spark.createDataFrame([(" -73.9 ",), ("0",), ("",), ("abc",), ("NaN",), ("0.0",)], "v string")
    got = [r[0] for r in df.select(zones.coordinate(F.col("v"))).collect()]
    assert got == [-73.9, None, None, None, None, None]


def test_projection_origin_and_inverse(spark):
    df = spark.createDataFrame([(984250.0, 0.0), (1000000.0, 200000.0)], "x double, y double")
    lon, lat = ZONE_PROJECTION.inverse(F.col("x"), F.col("y"))
    r = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    assert r[0].lon == pytest.approx(-74.0, abs=1e-12)
    assert r[0].lat == pytest.approx(40 + 10 / 60, abs=1e-10)
    # Forward projection of the computed point lands back on (x, y).
    p = ZONE_PROJECTION
    n, big_f, rho0 = p.constants
    phi, lam = math.radians(r[1].lat), math.radians(r[1].lon)
    rho = p.semi_major_m * big_f * p._t(phi) ** n
    x = rho * math.sin(n * (lam - math.radians(p.central_lon_deg))) / p.unit_m + p.false_easting
    y = (rho0 - rho * math.cos(n * (lam - math.radians(p.central_lon_deg)))) / p.unit_m
    assert x == pytest.approx(1000000.0, abs=1e-5) and y == pytest.approx(200000.0, abs=1e-5)


def test_schema_history_keeps_order_and_duplicates(spark):
    c = spark.createDataFrame(
        [("f1", "fhv", "2015-01", ["a", "b", "c", "b"]), ("f2", "fhv", "2017-01", ["c", "a", "d", "d"]),
         ("f3", "fhv", "2017-02", ["a", "c", "d"])],
        "file string, dataset string, month string, schema array<string>",
    )
    rows = {r.file: (r.removed, r.added) for r in schema_history(c).collect()}
    assert rows == {"f1": ([], []), "f2": (["b", "b"], ["d", "d"]), "f3": ([], [])}


def test_ordinals_across_blocks(spark):
    # Line numbers with gaps (empty lines removed) in two files.
    data = [("a", n) for n in (1, 2, 4, 5, 6, 9, 10, 11)] + [("b", n) for n in (3, 7)]
    df = spark.createDataFrame(data, "file_path string, line_no long")
    got = {(r.file_path, r.line_no): r.row for r in row_ordinals(df, "file_path", "line_no", block_size=3).collect()}
    want = {}
    for f in ("a", "b"):
        for i, n in enumerate(sorted(n for g, n in data if g == f)):
            want[(f, n)] = i
    assert got == want


def test_rules_cover_every_canonical_column():
    cab_cols = {r.column for r in feeds.CAB_RULES}
    assert set(feeds.MONEY_COLUMNS) <= cab_cols
    assert {r.column for r in feeds.HIRE_RULES} == {"hvfhs_license_num", "dispatching_base_num", "pulocationid",
                                                    "dolocationid", "sr_flag"}


def _inside_ring(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_trip_zones_match_brute_force(spark, sf_mid):
    """Every legacy point's zone equals a plain ray test over all polygons."""
    from meterline.plans import integrate

    shapes = [
        (r.zone_id, [[(p.x, p.y) for p in ring] for ring in r.rings])
        for r in integrate.reproject_zone_shapes(spark, sf_mid).collect()
    ]
    pts = integrate.trip_zone_points(spark, sf_mid).collect()
    assert pts
    checked = 0
    for r in pts:
        for lon, lat, got in ((r.pickup_lon, r.pickup_lat, r.pickup_zone), (r.dropoff_lon, r.dropoff_lat, r.dropoff_zone)):
            if lon is None or lat is None:
                assert got is None
                continue
            hits = [z for z, rings in shapes
                    if _inside_ring(rings[0], lon, lat) and not any(_inside_ring(h, lon, lat) for h in rings[1:])]
            assert got == (min(hits) if hits else None), (lon, lat, got, hits)
            checked += 1
    assert checked > 100


def test_mapping_from_config_and_unknown_derivation(spark, sf_small):
    import json
    from collections import OrderedDict

    from meterline.operators.conform import mapping_from_config
    from meterline.plans import pipeline

    m = mapping_from_config(json.loads(pipeline.EXAMPLE_USER_MAPPING_JSON, object_pairs_hook=OrderedDict))
    assert list(m) == ["pickup_time", "pickup_zone", "fare", "tip", "minutes", "paid_by"]
    assert m["pickup_zone"][1] == feeds.Derive("zone", ("pickup_longitude", "pickup_latitude"))
    df = pipeline.conform_with_user_mapping(spark, sf_small)
    assert df.where(F.col("pickup_time").isNull()).count() == 0
    bad = mapping_from_config({"z": [{"type": "function", "content": {"func_name": "nope", "params": ["a"]}}]})
    with pytest.raises(KeyError):
        pipeline.conform_with_mapping(spark, sf_small, bad, "yellow")


def test_repeat_counts_settles_hash_collisions(spark, monkeypatch):
    """With every row hashed alike, the exact regrouping alone decides."""
    from meterline.operators import distinct

    rows = [("a", 1, None), ("a", 1, None), ("a", 2, None), ("a", None, 1), ("a", None, 1), ("a", None, 1),
            ("b", 1, 1)]
    df = spark.createDataFrame(rows, "g string, x int, y int")
    want = {"a": (6, 3, 2), "b": (1, 1, 0)}

    def run(min_bytes):
        out = distinct.repeat_counts(df, ["g"], ["g", "x", "y"], hash_first_min_bytes=min_bytes)
        return {r.g: (r.rows, r.distinct_rows, r.repeated_groups) for r in out.collect()}

    assert run(1 << 40) == want  # whole-row grouping
    assert run(0) == want  # hash-first path
    monkeypatch.setattr(distinct, "_row_hash", lambda cols: F.lit(0).cast("long"))
    assert run(0) == want


def test_ordinals_of_targets_only(spark):
    from meterline.operators.ordinals import ordinals_of

    data = [("a", n) for n in (1, 2, 4, 5, 6, 9, 10, 11)] + [("b", n) for n in (3, 7)] + [("c", 1)]
    lines = spark.createDataFrame(data, "file_path string, line_no long")
    targets = spark.createDataFrame([("a", 9), ("a", 2), ("b", 7)], "file_path string, line_no long")
    got = {(r.file_path, r.line_no): r.row for r in ordinals_of(lines, targets, "file_path", "line_no", block_size=3).collect()}
    assert got == {("a", 9): 5, ("a", 2): 1, ("b", 7): 1}


def test_error_rows_point_at_data_rows(spark, sf_small):
    from meterline.plans import catalog, pipeline

    from meterline.plans import integrate

    log = pipeline.validate_integrated_lines(spark, sf_small)
    assert log.columns == ["dataset", "file", "row", "column", "value", "rule"]
    row_of = {(r.file_path, r.line_no): r.row for r in catalog.file_row_ordinals(spark, sf_small).collect()}
    want = []
    for f in feeds.FEEDS:
        for r in pipeline.conformed_errors(integrate.integrated(spark, sf_small, f), f).collect():
            want.append((r.dataset, r.file, row_of[(r.file, r.line_no)], r.column, r.value, r.rule))
    got = [tuple(r) for r in log.collect()]
    assert want and sorted(got) == sorted(want)


def test_lines_before_the_first_block_are_not_counted(spark, tmp_path):
    from meterline.operators import ordinals

    data = [("a", 1), ("a", 3), ("a", 3), ("a", 7), ("a", 8), (None, 1), ("b", 2), ("b", None)]
    spark.createDataFrame(data, "f string, n long").write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")

    def found(targets, size):
        wanted = spark.createDataFrame(targets, "f string, n long")
        return ordinals.ordinals_of(lines, wanted, "f", "n", block_size=size)

    rows = [("a", 3, 1), ("a", 3, 2), ("a", 8, 4), ("b", 2, 0)]
    for size in (2, 4, 100):
        assert sorted(map(tuple, found([("a", 8), ("a", 3), ("a", 4), ("b", 2), (None, 1)], size).collect())) == rows
    plan = found([("a", 8), ("b", 2)], 100)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(n,0)" in plan
