"""Reports derived from other results: wide tables, filters and heads of the
catalog, code values, and the summary of raw lines turned into clean trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

from meterline import feeds
from meterline.plans import catalog, integrate, metrics, pipeline
from tests.compare import assert_same


def _pivot(sql: str, keys: str, column: str, value: str, names) -> str:
    """A long result as one column per name."""
    cells = ", ".join(f"max({value}) FILTER (WHERE {column} = '{n}') AS {c}" for n, c in names)
    return f"SELECT {keys}, {cells} FROM ({sql.strip().rstrip(';')}) GROUP BY {keys}"


def test_speed_by_borough_wide(spark, sf_mid):
    sql = _pivot(metrics.MONTHLY_MEDIAN_SPEED_SQL, "dataset, month", "borough", "median_speed", feeds.BOROUGHS)
    assert assert_same(metrics.speed_by_borough_wide(spark, sf_mid), sql, sf_mid) > 0


def test_airport_time_wide(spark, sf_mid):
    sql = _pivot(metrics.AIRPORT_TRAVEL_TIME_SQL, "dataset, hour", "airport", "round(median_minutes, 2)", feeds.AIRPORTS)
    assert assert_same(metrics.airport_time_wide(spark, sf_mid), sql, sf_mid) == 48


def test_approximate_airport_time_is_exact_for_small_groups(spark, sf_mid):
    assert_same(metrics.approx_airport_travel_time(spark, sf_mid), metrics.AIRPORT_TRAVEL_TIME_SQL, sf_mid)


def test_schema_change_months(spark, sf_small):
    history = catalog.FEED_SCHEMA_HISTORY_SQL.strip().rstrip(";")
    changed = f"SELECT * FROM ({history}) WHERE len(added) + len(removed) > 0"
    assert assert_same(catalog.schema_change_months(spark, sf_small), changed, sf_small) > 0


def test_catalog_head_and_one_feed(spark, sf_small):
    files = sorted(tuple(r) for r in catalog.catalog(spark, sf_small).select("file", "dataset").collect())
    head = catalog.catalog_head(spark, sf_small).select("file", "dataset").collect()
    assert [tuple(r) for r in head] == files[:5]
    green = catalog.catalog_for_feed(spark, sf_small, "green").select("file", "dataset").collect()
    assert sorted(tuple(r) for r in green) == [f for f in files if f[1] == "green"]
    assert catalog.catalog_for_feed(spark, sf_small, "Green").count() == 0


def _whole_number(value: str | None) -> int | None:
    try:
        number = Decimal(value)
    except (InvalidOperation, TypeError):
        return None
    return int(number) if number == number.to_integral_value() else None


def test_integrated_code_values(spark, sf_small):
    want = Counter()
    for feed in feeds.CAB_FEEDS:
        for row in integrate.integrated(spark, sf_small, feed, targets=integrate.CODE_COLUMNS).collect():
            for column in integrate.CODE_COLUMNS:
                value = row[column]
                want[feed, column, value if value is None else value.strip(" ")] += 1
    got = integrate.integrated_code_values(spark, sf_small).collect()
    assert {(r["dataset"], r["column"], r["value"]): r["rows"] for r in got} == want
    assert all(r["as_int"] == _whole_number(r["value"]) for r in got)


def test_rejected_rows_are_those_in_the_error_log(spark, sf_small):
    entries, rows = Counter(), defaultdict(set)
    for e in pipeline.validate_integrated_lines(spark, sf_small).collect():
        month = e["file"].rsplit("_", 1)[1].removesuffix(".csv")
        entries[e["dataset"], month] += 1
        rows[e["dataset"], month].add((e["file"], e["row"]))
    summary = pipeline.raw_to_clean_trips(spark, sf_small).collect()
    assert entries
    for r in summary:
        key = r["dataset"], r["month"]
        assert (r["rejected"], r["error_values"]) == (len(rows[key]), entries[key])
        assert r["rows"] == r["kept"] + r["rejected"]
    assert set(entries) <= {(r["dataset"], r["month"]) for r in summary}
