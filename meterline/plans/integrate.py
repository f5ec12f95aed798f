"""Conforming the raw monthly files of each feed onto its current columns.

Per feed: the header table (one row per file) resolves the feed's mapping
once per file, data lines pick their fields by index, and legacy coordinate
pairs become zone ids through the grid join of :mod:`meterline.operators.zones`.
Conformed tables are stored per feed, partitioned by month; a month can be
rebuilt alone without touching the others.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions.projection import project_points
from meterline.operators import conform as conform_ops
from meterline.operators import zones as zone_ops
from meterline.session import output_path, session_key
from meterline.sources import raw_lines, tables
from meterline.sources.sinks import read_table_like, store, write_table

_grids: dict[tuple[str, str, float], DataFrame] = {}


def grid_key(data_dir: str, cell: float = zone_ops.DEFAULT_CELL) -> str:
    return f"{tables.table_path(data_dir, tables.ZONE_SHAPES)}@{cell}"


def zone_grid(spark: SparkSession, data_dir: str, cell: float = zone_ops.DEFAULT_CELL) -> DataFrame:
    """The zone grid of a data folder's polygons.  It is small and reused by
    both trip ends of every job in the session, so it is cached once."""
    key = (session_key(spark), tables.table_path(data_dir, tables.ZONE_SHAPES), cell)
    if key not in _grids:
        shapes = zone_ops.reproject_shapes(tables.zone_shapes(spark, data_dir))
        _grids[key] = zone_ops.zone_grid(shapes, cell).cache()
    return _grids[key]


def _zone_derivation(df: DataFrame, args: Sequence[Column], out: str, context: Mapping) -> DataFrame:
    lon, lat = f"{out}_lon", f"{out}_lat"
    with_pt = df.withColumn(lon, zone_ops.coordinate(args[0])).withColumn(lat, zone_ops.coordinate(args[1]))
    cell = context.get("cell", zone_ops.DEFAULT_CELL)
    return zone_ops.assign_zone(with_pt, lon, lat, out, context["zone_grid"], cell,
                                grid_key=context.get("grid_key")).drop(lon, lat)


DEFAULT_REGISTRY = conform_ops.Registry()
DEFAULT_REGISTRY.register("zone", _zone_derivation)


def conform_lines(
    spark: SparkSession,
    data_dir: str,
    lines: DataFrame,
    mapping: Mapping[str, Sequence],
    registry: conform_ops.Registry = DEFAULT_REGISTRY,
    headers: DataFrame | None = None,
) -> DataFrame:
    """``source_file, line_no, month`` and the mapping's targets (as text)
    for every data line of ``lines``.  ``headers`` (one row per file, as
    :func:`raw_lines.file_headers` makes) defaults to the header lines found
    in ``lines``."""
    if headers is None:
        headers = raw_lines.file_headers(lines)
    headers = conform_ops.resolve(headers, mapping)
    parsed = raw_lines.parsed_lines(lines, headers)
    derived = {s.name for sources in mapping.values() for s in sources if isinstance(s, feeds.Derive)}
    needs_zone = any(registry.get(name) is _zone_derivation for name in derived)
    context = {"zone_grid": zone_grid(spark, data_dir), "grid_key": grid_key(data_dir)} if needs_zone else {}
    return conform_ops.conform(
        parsed, mapping, registry, context,
        keep=[F.col("file_path").alias("source_file"), "line_no", "month"],
    )


def integrated(spark: SparkSession, data_dir: str, feed: str, month: str | None = None,
               targets: Sequence[str] | None = None, lines: DataFrame | None = None,
               headers: DataFrame | None = None) -> DataFrame:
    """Conformed rows of one feed (optionally one month, or some targets), from
    ``lines`` or else from the table of raw lines.  ``headers`` are those of all
    feeds' files, if they are known already."""
    mapping = feeds.MAPPINGS[feed]
    if targets is not None:
        mapping = OrderedDict((t, mapping[t]) for t in targets)
    if lines is None:
        lines = tables.trip_lines(spark, data_dir)
    lines = raw_lines.for_feed(lines, feed, month)
    if headers is not None:
        headers = raw_lines.for_feed(headers, feed, month)
    return conform_lines(spark, data_dir, lines, mapping, headers=headers)


def integrated_table_path(spark: SparkSession, data_dir: str, feed: str) -> str:
    return output_path(spark, data_dir, f"integrated_{feed}")


def integrate_feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Conform every file of a feed and store it partitioned by month.  The
    whole table is replaced, so months whose files are gone leave it."""
    df = integrated(spark, data_dir, feed)
    return store(df, integrated_table_path(spark, data_dir, feed), ("month",))


def integrate_fhv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate_feed_files(spark, data_dir, "fhv")


def integrate_fhvhv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate_feed_files(spark, data_dir, "fhvhv")


def integrate_green_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate_feed_files(spark, data_dir, "green")


def integrate_yellow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate_feed_files(spark, data_dir, "yellow")


def redo_month_partition(spark: SparkSession, data_dir: str, feed: str = "green", month: str = "2019-01") -> DataFrame:
    """Rebuild one month of a feed's conformed table from that month's files,
    leaving every other month untouched; a month without files ends empty.
    Returns the number of rows now stored for the month."""
    df = integrated(spark, data_dir, feed, month)
    path = integrated_table_path(spark, data_dir, feed)
    write_table(df.drop("month"), f"{path}/month={month}")
    stored = read_table_like(df, path).where(F.col("month") == month)
    return stored.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("dataset"), F.lit(month).alias("month"), "rows"
    )


# ------------------------------------------------------- legacy coordinates
ZONE_MAPPING = OrderedDict(
    [
        ("pickup", [feeds.zone(*p) for p in feeds.PICKUP_PAIRS]),
        ("dropoff", [feeds.zone(*p) for p in feeds.DROPOFF_PAIRS]),
    ]
)


def trip_points(spark: SparkSession, data_dir: str, kept: Sequence[str] = ()) -> DataFrame:
    """Cab data lines whose header holds a coordinate pair: the parsed pickup and
    dropoff points, and the text of the ``kept`` columns of the current layout."""
    lines = tables.trip_lines(spark, data_dir)
    lines = lines.where(
        raw_lines.files.file_name_filter("green") | raw_lines.files.file_name_filter("yellow")
    ).where(raw_lines.files.file_dataset("file_path").isin(*feeds.CAB_FEEDS))
    aliases = {name: feeds.MAPPINGS["yellow"][name] for name in kept}
    headers = conform_ops.resolve(raw_lines.file_headers(lines), {**ZONE_MAPPING, **aliases})
    headers = headers.where((F.col("_pick_pickup") > 0) | (F.col("_pick_dropoff") > 0))
    parsed = raw_lines.parsed_lines(lines, headers)
    cols = {}
    for end, derives in ZONE_MAPPING.items():
        pick = F.col(f"_pick_{end}")
        for a, coord in enumerate(("lon", "lat")):
            expr = None
            for k, d in enumerate(derives, start=1):
                v = conform_ops.field_value(d.params[a])
                expr = F.when(pick == k, v) if expr is None else expr.when(pick == k, v)
            cols[f"{end}_{coord}"] = zone_ops.coordinate(expr)
    for name, sources in aliases.items():
        chosen = [F.when(F.col(f"_pick_{name}") == k, conform_ops.field_value(s)) for k, s in enumerate(sources, start=1)]
        cols[name] = F.coalesce(*chosen)
    return parsed.select("file_path", "line_no", "dataset", "month", *[c.alias(n) for n, c in cols.items()])


def trip_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of :func:`trip_points` and their zones."""
    pts = trip_points(spark, data_dir)
    grid = zone_grid(spark, data_dir)
    key = grid_key(data_dir)
    pts = zone_ops.assign_zone(pts, "pickup_lon", "pickup_lat", "pickup_zone", grid, grid_key=key)
    return zone_ops.assign_zone(pts, "dropoff_lon", "dropoff_lat", "dropoff_zone", grid, grid_key=key)


def assign_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff zone of every legacy cab line with coordinates."""
    return trip_zone_points(spark, data_dir).select("file_path", "line_no", "pickup_zone", "dropoff_zone")


FEET_PER_MILE = 5280


def metered_below_straight_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy cab lines with their ends in projected feet, the straight line between
    them and whether the metered distance is shorter, which no real trip can be."""
    points = trip_points(spark, data_dir, ["trip_distance"])
    for end in ("pickup", "dropoff"):
        points = project_points(points, f"{end}_lon", f"{end}_lat", f"{end}_x", f"{end}_y")
    across, up = F.col("dropoff_x") - F.col("pickup_x"), F.col("dropoff_y") - F.col("pickup_y")
    straight = F.round(F.sqrt(across * across + up * up) / FEET_PER_MILE, 2)
    text = F.trim("trip_distance")
    number = F.when(text.rlike(zone_ops.DECIMAL_TEXT), text.try_cast("double"))
    measured = points.withColumns({"straight_miles": straight, "metered_miles": F.when(F.abs(number) < float("inf"), number)})
    return measured.select(
        "file_path", "line_no", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "straight_miles", "metered_miles",
        (F.col("metered_miles") < F.col("straight_miles")).alias("too_short"),
    )


def legacy_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legacy file: lines, usable points and zoned points per trip end."""
    p = trip_zone_points(spark, data_dir)
    return p.groupBy("file_path", "dataset", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull()).alias("pickup_points"),
        F.count("pickup_zone").alias("pickup_zoned"),
        F.count_if(F.col("dropoff_lon").isNotNull() & F.col("dropoff_lat").isNotNull()).alias("dropoff_points"),
        F.count("dropoff_zone").alias("dropoff_zoned"),
    )


LONGITUDES = ("pickup_longitude", "dropoff_longitude", "start_lon", "end_lon")
LATITUDES = ("pickup_latitude", "dropoff_latitude", "start_lat", "end_lat")


def city_range(spark: SparkSession, data_dir: str) -> tuple[tuple[float, float], tuple[float, float]]:
    """Lowest and highest longitude and latitude of the zone polygons, to six
    decimals."""
    points = reproject_zone_shapes(spark, data_dir).select(F.explode(F.flatten("rings")).alias("p"))
    r = points.agg(*[F.round(f(f"p.{c}"), 6) for c in "xy" for f in (F.min, F.max)]).first()
    return (r[0], r[1]), (r[2], r[3])


def legacy_coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legacy file and coordinate column: values that are missing (or zero),
    no finite decimal number, or outside the city's range.  One aggregation per
    file counts all columns; files without data lines are listed too."""
    names = LONGITUDES + LATITUDES
    lines = tables.trip_lines(spark, data_dir)
    headers = raw_lines.file_headers(lines).where(F.arrays_overlap("header", F.array(*[F.lit(n) for n in names])))
    headers = conform_ops.resolve(headers, {n: [n] for n in names})
    lon_range, lat_range = city_range(spark, data_dir)

    def counts(name: str) -> Column:
        text = F.trim(F.when(F.array_contains("header", name), conform_ops.field_value(name)))
        number = F.when(text.rlike(zone_ops.DECIMAL_TEXT), text.try_cast("double"))
        finite = F.coalesce(F.abs(number) < float("inf"), F.lit(False))
        low, high = lon_range if name in LONGITUDES else lat_range
        missing = F.coalesce((text == "") | (number == 0), text.isNull())
        return F.struct(
            F.count_if(missing).alias("missing"),
            F.count_if(~missing & ~finite).alias("unparsable"),
            F.count_if(~missing & finite & ~number.between(low, high)).alias("outside"),
        ).alias(name)

    per_file = raw_lines.parsed_lines(lines, headers).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), *[counts(n) for n in names]
    )
    found = F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("counts")) for n in names])
    held = F.filter(found, lambda c: F.array_contains("header", c["column"]))
    listed = headers.select("file_path", "dataset", "month", "header").join(per_file, "file_path", "left")
    return listed.select("file_path", "dataset", "month", "rows", F.explode(held).alias("c")).select(
        "file_path", "dataset", "month", "c.column",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in (
            ("rows", F.col("rows")), *[(n, F.col(f"c.counts.{n}")) for n in ("missing", "unparsable", "outside")]
        )],
    )


def reproject_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone polygons with vertices in longitude and latitude degrees."""
    return zone_ops.reproject_shapes(tables.zone_shapes(spark, data_dir))


CODE_COLUMNS = ("vendorid", "ratecodeid", "payment_type", "store_and_fwd_flag")


def integrated_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed texts of the code columns of conformed cab files,
    with counts and their integer reading when they are whole numbers."""
    parts = []
    for feed in feeds.CAB_FEEDS:
        rows = integrated(spark, data_dir, feed, targets=CODE_COLUMNS)
        parts.append(
            rows.select(
                F.lit(feed).alias("dataset"),
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column"), F.trim(F.col(c)).alias("value")) for c in CODE_COLUMNS])
                ).alias("c"),
            ).select("dataset", "c.column", "c.value")
        )
    counts = parts[0].unionByName(parts[1]).groupBy("dataset", "column", "value").agg(F.count(F.lit(1)).alias("rows"))
    d = F.col("value").try_cast("decimal(38,9)")
    # The type rounds to nine decimals, so a longer fraction is told by its text.
    fraction = F.col("value").rlike(r"^[^eE]*\.[0-9]*[1-9][0-9]*\z")
    as_int = F.when((d == F.floor(d)) & ~fraction, d.try_cast("int"))
    return counts.withColumn("as_int", as_int.cast("int"))
