"""Mappings with functions of the user.  All rows are made up."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from meterline import feeds
from meterline.operators.conform import Registry, mapping_from_config
from meterline.plans import integrate, pipeline
from meterline.sources import raw_lines, tables

LINES = "file_path string, line_no long, line string"


def _function(name: str, *params: str) -> dict:
    return {"type": "function", "content": {"func_name": name, "params": params}}


def _conformed(spark, rows: list[str], config: dict, registry: Registry) -> list[tuple]:
    lines = spark.createDataFrame([("yellow_tripdata_2019-01.csv", i, line) for i, line in enumerate(rows)], LINES)
    found = integrate.conform_lines(spark, "", lines, mapping_from_config(config), registry)
    return [tuple(r)[3:] for r in found.sort("line_no").collect()]


def test_functions_of_every_kind(spark):
    registry = Registry()
    registry.register_column("miles", lambda km: F.round(km.try_cast("double") / 1.609344, 1))
    registry.register_arrow("joined", lambda a, b: pc.binary_join_element_wise(a, b, "-"))
    registry.register_arrow("priced", lambda code, prices: pa.array([prices.get(c) for c in code.to_pylist()], pa.float64()), "double", {"x": 2.5})
    config = {
        "trip.miles": [{"type": "column", "content": "trip.distance"}, _function("miles", "trip.km")],
        "both": [_function("joined", "code", "trip.km")],
        "price": [_function("priced", "code")],
        "a`b": [{"type": "column", "content": "a`b"}],
    }
    rows = ["Code,trip.km,A`B", "x,16.09344,1", ",3,2", "y,far,", "x"]
    assert _conformed(spark, rows, config, registry) == [
        ("10.0", "x-16.09344", "2.5", "1"),
        ("1.9", None, None, "2"),
        (None, "y-far", None, None),
        (None, None, "2.5", None),
    ]
    assert _conformed(spark, ["trip.distance,trip.km", "7,1"], config, registry) == [("7", None, None, None)]


def test_one_name_with_different_numbers_of_parameters(spark):
    registry = Registry()
    registry.register_column("first", lambda *values: F.coalesce(*values))
    config = {"v": [_function("first", "a", "b"), _function("first", "b", "c"), _function("first", "c")]}
    assert _conformed(spark, ["a,b", ",2"], config, registry) == [("2",)]
    assert _conformed(spark, ["c,b", "3,"], config, registry) == [("3",)]
    assert _conformed(spark, ["c", "4"], config, registry) == [("4",)]


def test_example_mapping(spark, sf_small):
    rows = pipeline.conform_with_user_mapping(spark, sf_small).collect()
    assert {r.paid_by for r in rows} >= {"card", "cash"}
    lines = tables.trip_lines(spark, sf_small)
    parsed = raw_lines.parsed_lines(lines).where(F.col("dataset").isin(*feeds.CAB_FEEDS)).collect()
    held = {(r.source_file, r.line_no): r for r in rows}
    checked = 0
    for r in parsed:
        cell = dict(zip(r.header, r.fields))
        times = [cell.get(n) for n in r.header if n.endswith("datetime")]
        try:
            start, end = (datetime.fromisoformat(next(t for n, t in cell.items() if kind in n)) for kind in ("pickup_datetime", "dropoff_datetime"))
        except (ValueError, StopIteration):
            continue
        found = held[(r.file_path, r.line_no)].minutes
        assert times and abs(float(found) - (end - start).total_seconds() / 60) < 0.006
        checked += 1
    assert checked > 50
