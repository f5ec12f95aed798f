"""Reading a folder of monthly CSV files into the line layout."""

from __future__ import annotations

import os

from meterline.plans import catalog, integrate
from meterline.sources import raw_lines, sinks, tables
from meterline.operators.validate import drop_logged_rows


def _write_files(folder: str) -> dict[str, list[str]]:
    # Made-up monthly files: a CRLF file, a blank second line, a header-only
    # file and a quoted comma.
    contents = {
        "a/yellow_tripdata_2019-01.csv": ["VendorID,fare_amount", "1,2.50", "", "2,\"3,5\""],
        "b/green_tripdata_2016-07.csv": [" VendorID , Fare_Amount ", "2,1.00", "1,7.25"],
        "b/fhv_tripdata_2015-01.csv": ["Dispatching_base_num,Pickup_date"],
    }
    for name, lines in contents.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        sep = "\r\n" if name.startswith("a/") else "\n"
        with open(path, "w", newline="") as f:
            f.write(sep.join(lines) + sep)
    return contents


def test_csv_sink_and_series_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("2019-01", "x", 1), ("2019-02", "y", None)], "month string, a string, b int")
    sinks.write_headed_csv(df, str(tmp_path / "csv"), ("month",))
    back = spark.read.option("header", "true").csv(str(tmp_path / "csv"))
    assert sorted((r.month, r.a) for r in back.collect()) == [("2019-01", "x"), ("2019-02", "y")]
    series = spark.createDataFrame([("trips", "fhv", ["2019-01", "2019-02"], [1.0, None])],
                                   "metric string, dataset string, months array<string>, values array<double>")
    sinks.write_json_documents(series, str(tmp_path / "json"), ("metric", "dataset"))
    tidy = sinks.read_series_json(spark, str(tmp_path / "json"))
    assert sorted((r.month, r.value) for r in tidy.collect()) == [("2019-01", 1.0), ("2019-02", None)]


def test_drop_logged_rows(spark):
    rows = spark.createDataFrame([("f", 1), ("f", 2), ("g", 1)], "file string, line_no long")
    log = spark.createDataFrame([("f", 2, "x"), ("f", 2, "y")], "file string, line_no long, column string")
    assert sorted(tuple(r) for r in drop_logged_rows(rows, log, ["file", "line_no"]).collect()) == [("f", 1), ("g", 1)]


def test_known_headers_are_not_read_again(spark, sf_small):
    lines = tables.trip_lines(spark, sf_small)
    headers = raw_lines.stored_headers(lines)
    known = integrate.integrated(spark, sf_small, "fhv", lines=lines, headers=headers)
    alone = integrate.integrated(spark, sf_small, "fhv", lines=lines)
    assert sorted(map(str, known.collect())) == sorted(map(str, alone.collect()))
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation") for df in (known, alone)]
    assert scans == [1, 2]
