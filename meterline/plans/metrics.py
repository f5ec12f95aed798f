"""Monthly trip metrics over the valid trips of every feed.

All six monthly figures come out of one aggregation over one scan of each
trip table: the zone lookup is joined by broadcast, partial aggregation
collapses each task's rows to one per feed and month before the shuffle, and
money is summed as exact cents.  Medians use the exact lower quantile of
:mod:`meterline.operators.quantiles`, which holds for groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions.files import file_month, month_start
from meterline.operators import trips as trip_ops
from meterline.operators.joins import join_groups
from meterline.operators.quantiles import approx_quantiles, group_stats, lower_quantile, quantile_sketch, usable
from meterline.plans import common
from meterline.plans.reference_sql import VALID_CAB, VALID_TRIPS
from meterline.session import checkpoint_root, output_path
from meterline.sources.sinks import store, write_json_documents, write_table

MONTH_KEYS = ("dataset", "month")


def with_boroughs(spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    pu = common.zone_boroughs(spark, data_dir, "pu")
    do = common.zone_boroughs(spark, data_dir, "do")
    return (
        trips.join(pu, trips["pulocationid"] == pu["pu_id"], "left")
        .join(do, trips["dolocationid"] == do["do_id"], "left")
        .drop("pu_id", "do_id")
    )


def monthly_figures(
    spark: SparkSession, data_dir: str, include_hire: bool = True, include_boroughs: bool = True
) -> DataFrame:
    """``dataset, month`` with every monthly figure; one row per feed and
    month having a valid trip.  Money figures are NULL for hire feeds, trips
    within a borough without ``include_boroughs``, which saves the zone joins."""
    cab = common.cab(spark, data_dir)
    trips = trip_ops.cab_trip_view(cab)
    if include_hire:
        trips = trips.unionByName(trip_ops.hire_trip_view(common.hire(spark, data_dir)))
    intra_count = F.lit(None).cast("long")
    if include_boroughs:
        trips = with_boroughs(spark, data_dir, trips)
        intra = (F.col("pu_borough") == F.col("do_borough")) & F.col("pu_borough").isin(*feeds.INTRA_BOROUGHS)
        intra_count = F.count_if(F.coalesce(intra, F.lit(False)))
    timed = F.col("seconds").isNotNull()
    agg = trips.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        intra_count.alias("intra_borough_trips"),
        F.sum("receipt").alias("_receipts"),
        F.sum(F.when(timed, F.col("receipt"))).alias("_timed_receipts"),
        F.sum("seconds").alias("_seconds"),
        F.count_if(timed).alias("timed_trips"),
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0).cast("decimal(18,2)"))).alias("_tips"),
    )
    cab_row = F.col("dataset").isin(*feeds.CAB_FEEDS)
    receipts = F.col("_receipts").cast("double")
    minutes = F.col("_seconds").cast("double") / F.lit(60.0)
    return agg.select(
        *MONTH_KEYS,
        "trips",
        "intra_borough_trips",
        F.when(cab_row, receipts).alias("total_receipts"),
        F.when(cab_row, receipts / F.col("trips")).alias("avg_receipt"),
        F.when(cab_row & (F.col("timed_trips") > 0) & (minutes != 0),
               F.col("_timed_receipts").cast("double") / minutes).alias("cost_per_minute"),
        F.when(cab_row, F.col("_tips").cast("double") / F.col("trips")).alias("avg_tip"),
        "timed_trips",
    )


def _series(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Store a monthly series partitioned by feed and return what was stored."""
    return store(df, output_path(spark, data_dir, name), partition_by=("dataset",), cluster=True)


def monthly_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per feed and month."""
    df = monthly_figures(spark, data_dir, include_boroughs=False).select(*MONTH_KEYS, "trips")
    return _series(spark, data_dir, "monthly_trip_count", df)


def monthly_intra_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips staying inside Manhattan plus trips staying inside Brooklyn."""
    df = monthly_figures(spark, data_dir).select(*MONTH_KEYS, F.col("intra_borough_trips").alias("trips"))
    return _series(spark, data_dir, "monthly_intra_borough_trips", df)


def monthly_total_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = monthly_figures(spark, data_dir, include_hire=False, include_boroughs=False).select(*MONTH_KEYS, "total_receipts")
    return _series(spark, data_dir, "monthly_total_receipts", df)


def monthly_avg_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts divided by all valid trips of the month."""
    df = monthly_figures(spark, data_dir, include_hire=False, include_boroughs=False).select(*MONTH_KEYS, "avg_receipt")
    return _series(spark, data_dir, "monthly_avg_receipt", df)


def monthly_cost_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of timed trips over their total minutes (a ratio of sums)."""
    df = (
        monthly_figures(spark, data_dir, include_hire=False, include_boroughs=False)
        .where(F.col("timed_trips") > 0)
        .select(*MONTH_KEYS, "cost_per_minute")
    )
    return _series(spark, data_dir, "monthly_cost_per_minute", df)


def monthly_avg_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips (missing as zero) divided by all valid trips, any payment type."""
    df = monthly_figures(spark, data_dir, include_hire=False, include_boroughs=False).select(*MONTH_KEYS, "avg_tip")
    return _series(spark, data_dir, "monthly_avg_tip", df)


REPORT_METRICS = ("trips", "intra_borough_trips", "total_receipts", "avg_receipt", "cost_per_minute", "avg_tip")
MONEY_METRICS = ("total_receipts", "avg_receipt", "cost_per_minute", "avg_tip")


def monthly_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six monthly figures side by side; also stored as one series per
    metric and feed."""
    df = monthly_figures(spark, data_dir).select(*MONTH_KEYS, *REPORT_METRICS)
    stored = store(df, output_path(spark, data_dir, "monthly_metrics_report"), partition_by=("dataset",), cluster=True)
    long = _metric_rows(stored)
    store(long, output_path(spark, data_dir, "monthly_metrics_report_series"),
          partition_by=("metric", "dataset"), cluster=True)
    return stored


def _metric_rows(report: DataFrame) -> DataFrame:
    """``metric, dataset, month, value`` (money metrics only for cab feeds)."""
    long = report.select(
        *MONTH_KEYS,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in REPORT_METRICS])
        ).alias("m"),
    ).select("m.metric", *MONTH_KEYS, "m.value")
    money = F.col("metric").isin(*MONEY_METRICS)
    return long.where(~money | F.col("dataset").isin(*feeds.CAB_FEEDS))


def monthly_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per metric and feed: ascending months, aligned values.
    Each is written as one JSON document with NULL values kept."""
    report = monthly_figures(spark, data_dir).select(*MONTH_KEYS, *REPORT_METRICS)
    rows = _metric_rows(report)
    series = (
        rows.groupBy("metric", "dataset")
        .agg(F.sort_array(F.collect_list(F.struct("month", "value"))).alias("s"))
        .select(
            "metric",
            "dataset",
            F.transform("s", lambda x: x["month"]).alias("months"),
            F.transform("s", lambda x: x["value"]).alias("values"),
        )
    )
    path = output_path(spark, data_dir, "monthly_series_json")
    write_json_documents(series, path, ("metric", "dataset"))
    return spark.read.schema(series.schema).json(path).select(*series.columns)


# ------------------------------------------------------------------ medians
def _timed_cab(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    cab = common.cab(spark, data_dir)
    if months is not None:
        # The containment tests reach the Parquet reader; the exact month follows.
        named = [F.col("source_file").contains(m) for m in months]
        cab = cab.where(reduce(or_, named, F.lit(False))).where(file_month("source_file").isin(*months))
    v = trip_ops.cab_trip_view(cab)
    return v.withColumn("minutes", F.col("seconds").cast("double") / F.lit(60.0))


def _cab_with_boroughs(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """All valid cab trips; ``borough`` is the common borough of both ends
    when it is one of the five (else NULL); ``speed`` needs both times."""
    t = with_boroughs(spark, data_dir, _timed_cab(spark, data_dir, months))
    names = [b for b, _ in feeds.BOROUGHS]
    same = (F.col("pu_borough") == F.col("do_borough")) & F.col("pu_borough").isin(*names)
    return t.select(
        *MONTH_KEYS,
        F.when(same, F.col("pu_borough")).alias("borough"),
        F.when(F.col("minutes") != 0, F.col("trip_distance") / F.col("minutes")).alias("speed"),
    )


def _borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed valid cab trips with both ends in one of the five boroughs."""
    return _cab_with_boroughs(spark, data_dir).where(F.col("borough").isNotNull())


def _with_grid(stats: DataFrame, column: str, values) -> DataFrame:
    """Feed-months present in ``stats`` crossed with fixed ``values``."""
    return stats.select(*MONTH_KEYS).distinct().withColumn(
        column, F.explode(F.array(*[F.lit(v) for v in values]))
    )


def median_speed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass sizes every (feed, month, borough) group and yields the
    month grid; a second computes the exact medians."""
    t = _cab_with_boroughs(spark, data_dir)
    keys = [*MONTH_KEYS, "borough"]
    checkpoint_root(spark)
    stats = t.groupBy(*keys).agg(*group_stats(F.col("speed"))).checkpoint()
    grid = _with_grid(stats, "borough", [b for b, _ in feeds.BOROUGHS])
    med = lower_quantile(t.where(F.col("borough").isNotNull()), keys, "speed", 0.5, "median_speed",
                         stats=stats.where(F.col("borough").isNotNull()))
    return join_groups(grid, med, keys, "left").select(*keys, "median_speed")


def monthly_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median of miles per minute of trips within each borough."""
    df = median_speed_rows(spark, data_dir).select(*MONTH_KEYS, "borough", "median_speed")
    return _series(spark, data_dir, "monthly_median_speed", df)


def speed_by_borough_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median borough speeds as a month-by-borough table."""
    rows = median_speed_rows(spark, data_dir)
    return rows.groupBy(*MONTH_KEYS).agg(
        *[F.max(F.when(F.col("borough") == b, F.col("median_speed"))).alias(c) for b, c in feeds.BOROUGHS]
    )


def approx_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _cab_with_boroughs(spark, data_dir)
    keys = [*MONTH_KEYS, "borough"]
    agg = t.groupBy(*keys).agg(F.percentile_approx("speed", 0.5, 10_000).alias("median_speed"))
    grid = _with_grid(agg, "borough", [b for b, _ in feeds.BOROUGHS])
    return join_groups(grid, agg.where(F.col("borough").isNotNull()), keys, "left").select(*keys, "median_speed")


def store_speed_sketches(spark: SparkSession, data_dir: str, path: str, months: Sequence[str] | None = None) -> None:
    """Store at ``path`` one sketch of the trip speeds of every feed, month and borough,
    and one row without a borough for each month's other trips.

    With ``months`` only their files' trips are read and only they are replaced;
    they should include those whose files are gone, which then have no rows left."""
    t = _cab_with_boroughs(spark, data_dir, months).where("month IS NOT NULL")
    speed = F.when(F.col("borough").isNotNull(), F.col("speed"))
    found = t.groupBy(*MONTH_KEYS, "borough").agg(F.count(usable(speed)).alias("trips"), quantile_sketch(speed).alias("sketch"))
    write_table(found, path, ("month",), dynamic=months is not None, cluster=True)


def trailing_medians(sketches: DataFrame, months: int = 12) -> DataFrame:
    """``dataset, month, borough, trips, median_speed`` over each month and those
    before it, ``months`` in all, from stored sketches alone.

    There is a row for each of the five boroughs and every month that has a row in
    ``sketches``; without speeds the median is NULL."""
    start = month_start("month").cast("date")
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    reached = sketches.where("borough IS NOT NULL AND trips > 0").withColumn("later", later)
    reached = reached.withColumn("month", F.date_format(F.add_months(start, F.col("later")), "yyyy-MM"))
    keys = [*MONTH_KEYS, "borough"]
    pooled = reached.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch").alias("sketch"))
    grid = _with_grid(sketches, "borough", [b for b, _ in feeds.BOROUGHS])
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    return grid.join(pooled, keys, "left").select(
        *keys, F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), median.alias("median_speed")
    )


def trailing_year_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median borough speeds over the year up to each month.  A new month
    takes :func:`store_speed_sketches` with that month and no older trips."""
    path = output_path(spark, data_dir, "speed_sketches")
    store_speed_sketches(spark, data_dir, path)
    return trailing_medians(spark.read.parquet(path).withColumn("month", F.col("month").cast("string")))


def _cab_with_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid cab trips; ``airport`` named when the trip runs from
    Midtown to an airport (else NULL), with its pickup hour and minutes."""
    t = _timed_cab(spark, data_dir)
    a = common.airport_ids(spark, data_dir)
    j = t.join(a, t["dolocationid"] == a["airport_id"], "left")
    from_midtown = F.col("pulocationid").isin(*feeds.MIDTOWN_ZONES)
    return j.select(
        *MONTH_KEYS,
        F.when(from_midtown, F.col("airport")).alias("airport"),
        F.hour("pickup_datetime").alias("hour"),
        "minutes",
    )


def _airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed valid cab trips from Midtown to an airport."""
    t = _timed_cab(spark, data_dir).where(F.col("pulocationid").isin(*feeds.MIDTOWN_ZONES))
    a = common.airport_ids(spark, data_dir)
    return (
        t.join(a, t["dolocationid"] == a["airport_id"])
        .where(F.col("minutes").isNotNull())
        .select(*MONTH_KEYS, "airport", F.hour("pickup_datetime").alias("hour"), "minutes")
    )


def _airport_hour_grid(spark: SparkSession) -> DataFrame:
    return (
        common.literal_rows(spark, "dataset", feeds.CAB_FEEDS)
        .withColumn("airport", F.explode(F.array(*[F.lit(n) for n, _ in feeds.AIRPORTS])))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )


AIRPORT_KEYS = ("dataset", "airport", "hour")


def airport_travel_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    # Few trips run from Midtown to an airport; the medians pass over them twice.
    trips = _airport_trips(spark, data_dir).select(*AIRPORT_KEYS, "minutes").checkpoint()
    med = lower_quantile(trips, AIRPORT_KEYS, "minutes", 0.5, "median_minutes")
    return _airport_hour_grid(spark).join(med, list(AIRPORT_KEYS), "left").select(
        *AIRPORT_KEYS, "median_minutes"
    )


def airport_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median minutes from Midtown to each airport by pickup hour, all
    months pooled; stored as one airport-by-hour document per feed."""
    df = airport_travel_time_rows(spark, data_dir)
    stored = store(df, output_path(spark, data_dir, "airport_travel_time"), partition_by=("dataset",), cluster=True)
    by_airport = (
        stored.groupBy("dataset", "airport")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col("hour").cast("string"), "median_minutes")))).alias("hours"))
        .groupBy("dataset")
        .agg(F.map_from_entries(F.collect_list(F.struct("airport", "hours"))).alias("airports"))
    )
    write_json_documents(by_airport, output_path(spark, data_dir, "airport_travel_time_documents"), ("dataset",))
    return stored


def airport_time_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-airport table per cab feed, minutes rounded to two decimals."""
    rows = airport_travel_time_rows(spark, data_dir)
    return rows.groupBy("dataset", "hour").agg(
        *[F.max(F.when(F.col("airport") == n, F.round("median_minutes", 2))).alias(c) for n, c in feeds.AIRPORTS]
    )


def approx_airport_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    med = approx_quantiles(_airport_trips(spark, data_dir), AIRPORT_KEYS, "minutes", [0.5], ["median_minutes"])
    return _airport_hour_grid(spark).join(med, list(AIRPORT_KEYS), "left").select(*AIRPORT_KEYS, "median_minutes")


def airport_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median Midtown-to-airport minutes per feed, month and airport.
    One pass gives the month grid, the trip counts and the group sizes."""
    t = _cab_with_airports(spark, data_dir)
    keys = [*MONTH_KEYS, "airport"]
    checkpoint_root(spark)
    stats = t.groupBy(*keys).agg(*group_stats(F.col("minutes"))).checkpoint()
    grid = _with_grid(stats, "airport", [n for n, _ in feeds.AIRPORTS])
    timed = stats.where(F.col("airport").isNotNull())
    med = lower_quantile(t.where(F.col("airport").isNotNull()), keys, "minutes", 0.5, "median_minutes", stats=timed)
    counted = join_groups(grid, timed.select(*keys, F.col("_n").alias("trips")), keys, "left")
    return join_groups(counted, med, keys, "left").select(
        *keys, F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "median_minutes"
    )


PAIR_KEYS = ("dataset", "month", "pulocationid", "dolocationid")


def zone_pair_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median minutes of timed valid cab trips per pickup and
    dropoff zone pair, feed and month, with their trips.
    One pass sizes the pairs, one computes the medians."""
    t = _timed_cab(spark, data_dir).where(
        F.col("minutes").isNotNull() & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
    )
    keys = list(PAIR_KEYS)
    stats = t.groupBy(*keys).agg(*group_stats(F.col("minutes"), sketch=False))
    med = lower_quantile(t, keys, "minutes", 0.5, "median_minutes", stats=stats)
    counts = stats.where(F.col("_n") > 0).select(*keys, F.col("_n").alias("trips"))
    return join_groups(counts, med, keys).select(*keys, "trips", "median_minutes")


def approx_trip_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _timed_cab(spark, data_dir).where(F.col("minutes").isNotNull())
    return approx_quantiles(t, MONTH_KEYS, "minutes", [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


# ---------------------------------------------------------------- DuckDB
MONTHLY_TRIP_COUNT_SQL = f"""
SELECT dataset, month, count(*) AS trips FROM ({VALID_TRIPS}) GROUP BY ALL
"""

MONTHLY_INTRA_BOROUGH_TRIPS_SQL = f"""
SELECT t.dataset, t.month,
       count(*) FILTER (WHERE pz.borough = dz.borough AND pz.borough IN ('Manhattan', 'Brooklyn')) AS trips
FROM ({VALID_TRIPS}) t
LEFT JOIN taxi_zones pz ON pz.location_id = t.pulocationid
LEFT JOIN taxi_zones dz ON dz.location_id = t.dolocationid
GROUP BY ALL
"""

MONTHLY_TOTAL_RECEIPTS_SQL = f"""
SELECT feed AS dataset, month, sum(receipt) AS total_receipts FROM ({VALID_CAB}) GROUP BY ALL
"""

MONTHLY_AVG_RECEIPT_SQL = f"""
SELECT feed AS dataset, month, sum(receipt) / count(*) AS avg_receipt FROM ({VALID_CAB}) GROUP BY ALL
"""

MONTHLY_COST_PER_MINUTE_SQL = f"""
SELECT feed AS dataset, month,
       CASE WHEN sum(minutes) <> 0 THEN sum(receipt) / sum(minutes) END AS cost_per_minute
FROM ({VALID_CAB}) WHERE minutes IS NOT NULL GROUP BY ALL
"""

MONTHLY_AVG_TIP_SQL = f"""
SELECT feed AS dataset, month, sum(coalesce(tip_amount, 0)) / count(*) AS avg_tip FROM ({VALID_CAB}) GROUP BY ALL
"""

_BOROUGH_SPEEDS_SQL = f"""
SELECT c.feed AS dataset, c.month, pz.borough,
       CASE WHEN c.minutes <> 0 THEN c.trip_distance / c.minutes END AS speed
FROM ({VALID_CAB}) c
JOIN taxi_zones pz ON pz.location_id = c.pulocationid
JOIN taxi_zones dz ON dz.location_id = c.dolocationid
WHERE pz.borough = dz.borough AND c.minutes IS NOT NULL
  AND pz.borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
"""

MONTHLY_MEDIAN_SPEED_SQL = f"""
WITH months AS (SELECT DISTINCT feed AS dataset, month FROM ({VALID_CAB})),
grid AS (SELECT dataset, month, borough FROM months,
         (VALUES ('Manhattan'), ('Brooklyn'), ('Queens'), ('Bronx'), ('Staten Island')) b(borough)),
med AS (SELECT dataset, month, borough, quantile_disc(speed, 0.5) AS median_speed
        FROM ({_BOROUGH_SPEEDS_SQL}) GROUP BY ALL)
SELECT g.dataset, g.month, g.borough, m.median_speed
FROM grid g LEFT JOIN med m USING (dataset, month, borough)
"""

_AIRPORT_TRIPS_SQL = f"""
SELECT c.feed AS dataset, c.month, a.zone AS airport, hour(c.pickup_datetime) AS hour, c.minutes
FROM ({VALID_CAB}) c
JOIN (SELECT zone, min(location_id) AS id FROM taxi_zones
      WHERE zone IN ('Newark Airport', 'JFK Airport', 'LaGuardia Airport') GROUP BY zone) a
  ON a.id = c.dolocationid
WHERE c.pulocationid BETWEEN 161 AND 164 AND c.minutes IS NOT NULL
"""

AIRPORT_TRAVEL_TIME_SQL = f"""
WITH grid AS (
  SELECT d.dataset, a.airport, h.hour
  FROM (VALUES ('green'), ('yellow')) d(dataset),
       (VALUES ('Newark Airport'), ('JFK Airport'), ('LaGuardia Airport')) a(airport),
       range(24) h(hour)),
med AS (SELECT dataset, airport, hour, quantile_disc(minutes, 0.5) AS median_minutes
        FROM ({_AIRPORT_TRIPS_SQL}) GROUP BY ALL)
SELECT g.dataset, g.airport, CAST(g.hour AS INTEGER) AS hour, m.median_minutes
FROM grid g LEFT JOIN med m USING (dataset, airport, hour)
"""

AIRPORT_TIME_BY_MONTH_SQL = f"""
WITH months AS (SELECT DISTINCT feed AS dataset, month FROM ({VALID_CAB})),
grid AS (SELECT dataset, month, airport FROM months,
         (VALUES ('Newark Airport'), ('JFK Airport'), ('LaGuardia Airport')) a(airport)),
med AS (SELECT dataset, month, airport, count(*) AS trips, quantile_disc(minutes, 0.5) AS median_minutes
        FROM ({_AIRPORT_TRIPS_SQL}) GROUP BY ALL)
SELECT g.dataset, g.month, g.airport, coalesce(m.trips, 0) AS trips, m.median_minutes
FROM grid g LEFT JOIN med m USING (dataset, month, airport)
"""

ZONE_PAIR_TRAVEL_TIME_SQL = f"""
SELECT feed AS dataset, month, pulocationid, dolocationid, count(*) AS trips,
       quantile_disc(minutes, 0.5) AS median_minutes
FROM ({VALID_CAB})
WHERE minutes IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
"""
