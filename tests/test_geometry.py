"""Zone polygons from GeoJSON and points in projected feet."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from meterline.functions.projection import project_points, unproject_points
from meterline.operators.zones import assign_zone, zone_grid
from meterline.plans import integrate
from meterline.sources.geojson import zone_polygons

SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
HOLE = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 1.0]]


def _feature(zone, kind: str | None, coordinates=None) -> dict:
    geometry = kind and {"type": kind, "coordinates": coordinates, "bbox": [0]}
    return {"type": "Feature", "id": 7, "properties": {"zone_id": zone, "name": "x"}, "geometry": geometry}


def test_polygons_of_every_kind(spark, tmp_path):
    high = [[*p, 9.5] for p in SQUARE]
    features = [
        _feature(1, "Polygon", [SQUARE, HOLE]),
        _feature(2, "MultiPolygon", [[high], [SQUARE, HOLE]]),
        _feature(3, None),
        _feature(4, "Point", [1.0, 2.0]),
        _feature("1", "Polygon", [HOLE]),
    ]
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "crs": {}, "features": features}, indent=1))

    def ring(points):
        return [Row(x=x, y=y) for x, y, *_ in points]

    found = {(r.zone_id, r.part): r.rings for r in zone_polygons(spark, str(path)).collect()}
    assert found == {
        (1, 0): [ring(SQUARE), ring(HOLE)],
        (1, 1): [ring(HOLE)],
        (2, 0): [ring(SQUARE)],
        (2, 1): [ring(SQUARE), ring(HOLE)],
    }


def test_projection_both_ways(spark):
    df = spark.range(20_000).select((F.rand(1) * 360 - 180).alias("lon"), (F.rand(2) * 140 - 60).alias("lat"))
    there = unproject_points(project_points(df, "lon", "lat"), "x", "y", "lon_", "lat_")
    off = project_points(there, "lon_", "lat_", "x_", "y_").agg(F.max(F.abs(F.col("x") - F.col("x_"))), F.max(F.abs(F.col("y") - F.col("y_"))))
    assert max(off.first()) < 0.001 / 0.3048
    points = spark.createDataFrame([(-74.0, 40 + 1 / 6), (None, 1.0), (0.0, 90.0), (181.0, 0.0)], "lon double, lat double")
    rows = [(r.x, r.y) for r in project_points(points, "lon", "lat").collect()]
    assert rows[0][0] == 984250.0 and abs(rows[0][1]) < 1e-6
    assert rows[1:] == [(None, None)] * 3


def test_metered_distances(spark, sf_small):
    rows = integrate.metered_below_straight_line(spark, sf_small).collect()
    assert len(rows) == integrate.assign_trip_zones(spark, sf_small).count()
    for r in rows:
        ends = (r.pickup_x, r.pickup_y, r.dropoff_x, r.dropoff_y)
        if None in ends:
            assert r.straight_miles is None and r.too_short is None
            continue
        assert abs(r.straight_miles - math.dist(ends[:2], ends[2:]) / 5280) < 0.0050001
        assert r.too_short == (None if r.metered_miles is None else r.metered_miles < r.straight_miles)
    assert any(r.too_short for r in rows) and any(r.too_short is False for r in rows)


def _in_ring(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_large_and_small_zones_share_a_grid(spark):
    """A jagged country with a lake, and a town that is counted first where both hold a point."""

    def jagged(x, y, radius, corners):
        angles = [2 * math.pi * i / corners for i in range(corners)]
        ring = [(x + radius * (1 + i % 7 / 500) * math.cos(a), y + radius * (1 + i % 5 / 500) * math.sin(a)) for i, a in enumerate(angles)]
        return [*ring, ring[0]]

    country, lake, town = jagged(10, 45, 6, 2500), jagged(12, 46, 1, 300), jagged(8, 44, 0.05, 40)
    zones = [(2, 0, [country, lake]), (1, 0, [town]), (3, 0, [town])]
    shapes = spark.createDataFrame(zones, "zone_id int, part int, rings array<array<struct<x: double, y: double>>>")
    grid = zone_grid(shapes).cache()
    levels = {r.level for r in grid.select("level").distinct().collect()}
    assert 0 in levels and len(levels) > 1 and grid.count() < 20_000

    rng = random.Random(5)
    points = [(rng.uniform(2, 18), rng.uniform(37, 53)) for _ in range(3000)]
    points += [(rng.uniform(7.9, 8.1), rng.uniform(43.9, 44.1)) for _ in range(500)]
    points += [(rng.uniform(10.8, 13.2), rng.uniform(44.8, 47.2)) for _ in range(500)]
    df = spark.createDataFrame([*points, (None, 45.0)], "lon double, lat double")
    found = {(r.lon, r.lat): r.zone for r in assign_zone(df, "lon", "lat", "zone", grid).collect()}
    assert len(found) == len(points) + 1 and found[(None, 45.0)] is None
    for x, y in points:
        want = 1 if _in_ring(town, x, y) else 2 if _in_ring(country, x, y) and not _in_ring(lake, x, y) else None
        assert found[(x, y)] == want
