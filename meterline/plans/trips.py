"""Trip-level views and per-zone, per-borough, per-base and per-hour counts
over the valid trips of every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import trips as trip_fn
from meterline.operators import trips as trip_ops
from meterline.plans import common
from meterline.plans.reference_sql import VALID_CAB, VALID_HIRE, VALID_TRIPS
from meterline.plans.metrics import with_boroughs
from meterline.sources import tables


def _valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.all_trip_view(common.cab(spark, data_dir), common.hire(spark, data_dir))


def same_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips starting and ending in the same one of the five boroughs."""
    t = with_boroughs(spark, data_dir, _valid_trips(spark, data_dir))
    names = [b for b, _ in feeds.BOROUGHS]
    return t.where((F.col("pu_borough") == F.col("do_borough")) & F.col("pu_borough").isin(*names)).select(
        "dataset", "source_file", "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid",
        F.col("pu_borough").alias("borough"),
    )


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid timed cab trip: pickup hour, signed minutes, receipt, speed."""
    v = trip_ops.cab_trip_view(common.cab(spark, data_dir)).where(F.col("seconds").isNotNull())
    minutes = F.col("seconds").cast("double") / F.lit(60.0)
    return v.select(
        "dataset", "source_file", "pickup_datetime", "dropoff_datetime",
        trip_fn.pickup_hour().alias("pickup_hour"),
        minutes.alias("minutes"),
        "receipt",
        F.when(minutes != 0, F.col("trip_distance") / minutes).alias("speed"),
    )


def zone_monthly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per pickup zone, feed and month, with the zone's names.
    Counted first, then joined: the lookup meets one row per group."""
    counts = _valid_trips(spark, data_dir).groupBy("dataset", "month", "pulocationid").agg(
        F.count(F.lit(1)).alias("trips")
    )
    z = common.zones(spark, data_dir)
    return counts.join(z, counts["pulocationid"] == z["location_id"], "left").select(
        "dataset", "month", "pulocationid", "borough", "zone", "trips"
    )


def hire_overtakes_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the first month with more for-hire than cab trips from it, the month
    since when there always were more, and the trips of both kinds from then on."""
    hire = F.col("dataset").isin(*feeds.HIRE_FEEDS)
    monthly = _valid_trips(spark, data_dir).where("pulocationid IS NOT NULL AND month IS NOT NULL").groupBy("pulocationid", "month").agg(
        F.count_if(~hire).alias("cab"), F.count_if(hire).alias("hire")
    )
    more = F.col("hire") > F.col("cab")
    since = F.every(more).over(Window.partitionBy("pulocationid").orderBy(F.desc("month")))
    zones = monthly.withColumn("lasting", since).groupBy("pulocationid").agg(
        F.min(F.when(more, F.col("month"))).alias("first_month"),
        F.min(F.when(F.col("lasting"), F.col("month"))).alias("lasting_month"),
        F.sum(F.when(F.col("lasting"), F.col("cab"))).alias("cab_trips"),
        F.sum(F.when(F.col("lasting"), F.col("hire"))).alias("hire_trips"),
    )
    listed = tables.taxi_zones(spark, data_dir).select("location_id", "borough", "zone")
    return listed.join(zones, listed["location_id"] == zones["pulocationid"], "left").drop("pulocationid")


HIRE_OVERTAKES_CABS_SQL = f"""
WITH monthly AS (
  SELECT pulocationid, month, count(*) FILTER (dataset IN ('yellow', 'green')) AS cab, count(*) FILTER (dataset IN ('fhv', 'fhvhv')) AS hire
  FROM ({VALID_TRIPS}) WHERE pulocationid IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, NOT EXISTS (SELECT 1 FROM monthly l WHERE l.pulocationid = m.pulocationid AND l.month >= m.month AND l.hire <= l.cab) AS lasting
           FROM monthly m)
SELECT z.location_id, z.borough, z.zone, min(month) FILTER (hire > cab) AS first_month, min(month) FILTER (lasting) AS lasting_month,
       sum(cab) FILTER (lasting) AS cab_trips, sum(hire) FILTER (lasting) AS hire_trips
FROM taxi_zones z LEFT JOIN marked ON pulocationid = location_id GROUP BY ALL
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per pickup and dropoff borough, feed and month."""
    t = with_boroughs(spark, data_dir, _valid_trips(spark, data_dir))
    return t.groupBy(
        "dataset", "month", F.col("pu_borough").alias("pickup_borough"), F.col("do_borough").alias("dropoff_borough")
    ).agg(F.count(F.lit(1)).alias("trips"))


def base_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid for-hire trips per dispatching base (upper-cased), feed and
    month, with the base's share of the month."""
    v = trip_ops.valid_hire(common.hire(spark, data_dir))
    counts = v.groupBy(
        F.col("feed").alias("dataset"), "month", F.upper("dispatching_base_num").alias("base")
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("dataset", "month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips by pickup hour per feed, all months pooled, 24 rows per feed."""
    counts = _valid_trips(spark, data_dir).groupBy("dataset", F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    totals = counts.groupBy("dataset").agg(F.sum("trips").alias("_total"))
    grid = totals.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return grid.join(counts, ["dataset", "hour"], "left").select(
        "dataset", "hour",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        (F.coalesce("trips", F.lit(0)) / F.col("_total")).alias("share"),
    )


def named_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone name with the lowest id carrying it."""
    return common.named_zone_ids(common.taxi_zone_table(spark, data_dir))


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dispatching bases per for-hire feed and month
    (HyperLogLog++, 0.5% relative standard deviation; one sketch of 64 KB per feed and month)."""
    v = trip_ops.valid_hire(common.hire(spark, data_dir))
    return v.groupBy(F.col("feed").alias("dataset"), "month").agg(
        F.approx_count_distinct(F.upper("dispatching_base_num"), 0.005).alias("bases")
    )


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab feed, month and payment type (NULL its own group): valid
    trips, their share of the month, and the average tip (missing as zero).
    Tips are mostly recorded for card payments, which is why the monthly
    average tip runs over all payment types."""
    v = trip_ops.valid_cab(common.cab(spark, data_dir))
    counts = v.groupBy(F.col("feed").alias("dataset"), "month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.coalesce(trip_fn.as_money("tip_amount"), F.lit(0).cast(trip_fn.MONEY))).alias("_tips"),
    )
    w = Window.partitionBy("dataset", "month")
    return counts.select(
        "dataset", "month", "payment_type", "trips",
        (F.col("trips") / F.sum("trips").over(w)).alias("share"),
        (F.col("_tips").cast("double") / F.col("trips")).alias("avg_tip"),
    )


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of a feed and month's trips under way at once, and the
    first instant with that many.

    Starts and ends are summed per instant, counted through one day at a time,
    and the days' net changes then shift each day's peak, so that no task runs
    through a whole month of trips."""
    keys = ["dataset", "month"]
    under_way = _valid_trips(spark, data_dir).where("dropoff_datetime > pickup_datetime")
    changes = F.array(
        F.struct(F.col("pickup_datetime").alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("instant"), F.lit(-1).alias("change")),
    )
    moments = under_way.select(*keys, F.inline(changes)).groupBy(*keys, "instant").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("day", F.to_date("instant"))
    so_far = Window.partitionBy(*keys, "day").orderBy("instant").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = moments.withColumn("idle", -F.sum("change").over(so_far)).groupBy(*keys, "day").agg(
        F.min(F.struct("idle", "instant")).alias("peak"), F.sum("change").alias("change")
    )
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = days.select(*keys, F.struct((F.col("peak.idle") - before).alias("idle"), "peak.instant").alias("peak"))
    top = peaks.groupBy(*keys).agg(F.min("peak").alias("peak"))
    return top.select(*keys, (-F.col("peak.idle")).alias("peak_trips"), F.col("peak.instant").alias("peak_at"))


# ---------------------------------------------------------------- DuckDB
SAME_BOROUGH_TRIPS_SQL = f"""
SELECT t.dataset, t.source_file, t.pickup_datetime, t.dropoff_datetime, t.pulocationid, t.dolocationid, pz.borough
FROM ({VALID_TRIPS}) t
JOIN taxi_zones pz ON pz.location_id = t.pulocationid
JOIN taxi_zones dz ON dz.location_id = t.dolocationid
WHERE pz.borough = dz.borough AND pz.borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
"""

TRIP_MEASURES_SQL = f"""
SELECT feed AS dataset, source_file, pickup_datetime, dropoff_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       minutes, CAST(receipt AS DECIMAL(18, 2)) AS receipt, CASE WHEN minutes <> 0 THEN trip_distance / minutes END AS speed
FROM ({VALID_CAB}) WHERE minutes IS NOT NULL
"""

ZONE_MONTHLY_PICKUPS_SQL = f"""
SELECT t.dataset, t.month, t.pulocationid, z.borough, z.zone, count(*) AS trips
FROM ({VALID_TRIPS}) t LEFT JOIN taxi_zones z ON z.location_id = t.pulocationid
GROUP BY ALL
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT t.dataset, t.month, pz.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips
FROM ({VALID_TRIPS}) t
LEFT JOIN taxi_zones pz ON pz.location_id = t.pulocationid
LEFT JOIN taxi_zones dz ON dz.location_id = t.dolocationid
GROUP BY ALL
"""

BASE_MONTHLY_VOLUME_SQL = f"""
SELECT feed AS dataset, month, upper(trim(dispatching_base_num)) AS base, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, month) AS share
FROM ({VALID_HIRE}) GROUP BY 1, 2, 3
"""

HOURLY_TRIP_PROFILE_SQL = f"""
WITH c AS (SELECT dataset, hour(pickup_datetime) AS hour, count(*) AS trips FROM ({VALID_TRIPS}) GROUP BY ALL),
d AS (SELECT dataset, sum(trips) AS total FROM c GROUP BY ALL)
SELECT d.dataset, CAST(h.hour AS INTEGER) AS hour, coalesce(c.trips, 0) AS trips, coalesce(c.trips, 0) / d.total AS share
FROM d CROSS JOIN range(24) h(hour) LEFT JOIN c ON c.dataset = d.dataset AND c.hour = h.hour
"""

NAMED_ZONE_IDS_SQL = """
SELECT zone, min(location_id) AS location_id, count(*) AS ids FROM taxi_zones WHERE zone IS NOT NULL GROUP BY zone
"""

PAYMENT_TYPE_MIX_SQL = f"""
SELECT feed AS dataset, month, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, month) AS share,
       sum(coalesce(tip_amount, 0)) / count(*) AS avg_tip
FROM ({VALID_CAB}) GROUP BY 1, 2, 3
"""

PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT * FROM ({VALID_TRIPS}) WHERE dropoff_datetime > pickup_datetime),
c AS (SELECT dataset, month, pickup_datetime AS instant, 1 AS change FROM t
      UNION ALL SELECT dataset, month, dropoff_datetime, -1 FROM t),
m AS (SELECT dataset, month, instant, sum(change) AS change FROM c GROUP BY ALL),
r AS (SELECT *, sum(change) OVER (PARTITION BY dataset, month ORDER BY instant) AS trips FROM m)
SELECT dataset, month, trips AS peak_trips, instant AS peak_at FROM r
QUALIFY row_number() OVER (PARTITION BY dataset, month ORDER BY trips DESC, instant) = 1
"""
