"""Profiling the raw files: catalog, schema history, header and line checks.

The catalog is one aggregation over all lines grouped by file (partial
aggregation leaves one row per file per task before the shuffle, however
large a file is).  Everything else derives from the catalog or from the
one-row-per-file header table, except the line checks, which join each data
line to its file's header by broadcast and aggregate per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import files, text
from meterline.operators.distinct import repeat_counts
from meterline.operators.ordinals import row_ordinals
from meterline.session import output_path
from meterline.sources import raw_lines, tables
from meterline.sources.sinks import store

CATALOG_COLUMNS = ("file", "dataset", "month", "size_bytes", "num_records", "schema")


def file_catalog(lines: DataFrame) -> DataFrame:
    """One row per file: feed and month from its name, bytes (UTF-8 plus one
    newline per line), records (lines minus the header; empty lines count)
    and the normalized header."""
    per_file = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
        (F.count(F.lit(1)) - 1).cast("long").alias("num_records"),
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("_header"),
    )
    return per_file.select(
        F.col("file_path").alias("file"),
        files.file_dataset("file_path").alias("dataset"),
        files.file_month("file_path").alias("month"),
        "size_bytes",
        "num_records",
        text.header_names("_header").alias("schema"),
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_catalog(tables.trip_lines(spark, data_dir))


def file_schemas(lines: DataFrame) -> DataFrame:
    """``file, dataset, month, schema`` from header lines only: the
    ``line_no = 0`` filter reaches the Parquet reader, so jobs about headers
    never read the data lines."""
    h = lines.where(F.col("line_no") == 0).groupBy("file_path").agg(F.max("line").alias("_header"))
    return h.select(
        F.col("file_path").alias("file"),
        files.file_dataset("file_path").alias("dataset"),
        files.file_month("file_path").alias("month"),
        text.header_names("_header").alias("schema"),
    )


def schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_schemas(tables.trip_lines(spark, data_dir))


def build_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file catalog, stored as a table."""
    return store(catalog(spark, data_dir), output_path(spark, data_dir, "file_catalog"))


def catalog_for_feed(spark: SparkSession, data_dir: str, feed: str = "green") -> DataFrame:
    """Catalog rows of one feed (exact, case-sensitive match)."""
    return catalog(spark, data_dir).where(F.col("dataset") == F.lit(feed))


def catalog_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` catalog rows by file path (a top-n, not a sample)."""
    return catalog(spark, data_dir).orderBy("file").limit(n)


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and records per feed, plus an ``all`` row."""
    c = catalog(spark, data_dir)
    agg = c.rollup("dataset").agg(
        F.grouping("dataset").alias("_g"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("size_bytes"),
        F.sum("num_records").cast("long").alias("num_records"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("dataset")).alias("scope"),
        "files", "size_bytes", "num_records",
    )


STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, linear quartiles and max of file sizes
    and record counts, overall and per feed.  The catalog has one row per
    file, so the exact percentiles stay small."""
    c = catalog(spark, data_dir)
    long = c.select(
        "dataset",
        F.explode(
            F.array(
                F.struct(F.lit("size_bytes").alias("measure"), F.col("size_bytes").cast("double").alias("v")),
                F.struct(F.lit("num_records").alias("measure"), F.col("num_records").cast("double").alias("v")),
            )
        ).alias("m"),
    ).select("dataset", "m.measure", "m.v")
    agg = long.rollup("measure", "dataset").agg(
        F.grouping("measure").alias("_gm"),
        F.grouping("dataset").alias("_gd"),
        F.count("v").cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("v").alias("max"),
    ).where(F.col("_gm") == 0)
    values = {
        "count": F.col("count"), "mean": F.col("mean"), "std": F.col("std"), "min": F.col("min"),
        "25%": F.col("_q")[0], "50%": F.col("_q")[1], "75%": F.col("_q")[2], "max": F.col("max"),
    }
    return agg.select(
        F.when(F.col("_gd") == 1, F.lit("all")).otherwise(F.col("dataset")).alias("scope"),
        "measure",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), v.alias("value")) for s, v in values.items()])).alias("s"),
    ).select("scope", "measure", "s.stat", "s.value")


def names_removed(prev: Column, cur: Column) -> Column:
    """Names of ``prev`` absent from ``cur``, in order, duplicates kept."""
    return F.filter(prev, lambda x: ~F.array_contains(cur, x))


def schema_history(c: DataFrame) -> DataFrame:
    w = Window.partitionBy("dataset").orderBy("month", "file")
    prev = F.coalesce(F.lag("schema").over(w), F.col("schema"))
    return c.select(
        "dataset", "month", "file", "schema",
        names_removed(prev, F.col("schema")).alias("removed"),
        names_removed(F.col("schema"), prev).alias("added"),
    )


def feed_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the header names added and removed from one file to the
    next (files ordered by month, then path); stored as a table."""
    h = schema_history(schemas(spark, data_dir))
    return store(h, output_path(spark, data_dir, "feed_schema_history"))


def schema_change_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files where a feed's header gained or lost a name."""
    h = schema_history(schemas(spark, data_dir))
    return h.where((F.size("added") + F.size("removed")) > 0)


def header_layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct header layout per feed with its months and file count."""
    return schemas(spark, data_dir).groupBy("dataset", "schema").agg(
        F.count(F.lit(1)).alias("files"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )


def unmapped_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names that no conform mapping of their feed reads."""
    used = spark.createDataFrame(
        [(ds, n) for ds, m in feeds.MAPPINGS.items() for n in feeds.used_names(m)], "dataset string, name string"
    )
    names = schemas(spark, data_dir).select(
        "dataset", "file", "month", F.explode(F.array_distinct("schema")).alias("name")
    )
    unused = names.join(F.broadcast(used), ["dataset", "name"], "left_anti")
    return unused.groupBy("dataset", "name").agg(
        F.count(F.lit(1)).alias("files"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )


def header_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each file's header line deviates from plain lower-case names."""
    lines = tables.trip_lines(spark, data_dir).where(F.col("line_no") <= 1)
    g = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("h"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("l1"),
        F.count_if(F.col("line_no") == 1).alias("has1"),
    )
    names = F.split(text.strip_cr("h"), ",")
    norm = text.header_names("h")
    upper_any = F.exists(names, lambda n: n.rlike("[A-Z]"))
    lower_any = F.exists(names, lambda n: n.rlike("[a-z]"))
    return g.select(
        "file_path",
        F.col("h").endswith("\r").alias("crlf"),
        F.exists(names, lambda n: n.contains('"')).alias("quoted"),
        F.exists(names, lambda n: n.startswith(" ") | n.endswith(" ")).alias("padded"),
        F.when(~upper_any, F.lit("lower")).when(~lower_any, F.lit("upper")).otherwise(F.lit("mixed")).alias("name_case"),
        (F.size(norm) - F.size(F.array_distinct(norm))).cast("int").alias("repeated_names"),
        ((F.col("has1") > 0) & (F.coalesce(text.strip_cr("l1"), F.lit("")) == "")).alias("blank_line_1"),
    )


def ragged_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: data lines with too few or too many fields, with quotes,
    and repeated line texts."""
    lines = tables.trip_lines(spark, data_dir)
    headers = raw_lines.file_headers(lines).select(
        "file_path", "dataset", "month", F.size(F.split("header_line", ",")).cast("int").alias("header_fields")
    )
    d = raw_lines.data_lines(lines)
    joined = d.join(raw_lines.broadcast_headers(headers.select("file_path", "header_fields")), "file_path")
    n = F.size(text.csv_fields("text"))
    per_file = joined.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(n < F.col("header_fields")).alias("short_lines"),
        F.count_if(n > F.col("header_fields")).alias("long_lines"),
        F.count_if(F.col("text").contains('"')).alias("quoted_lines"),
    )
    # Distinct line texts per file without shuffling every text.
    distinct = repeat_counts(d, ["file_path"], ["text"]).select("file_path", F.col("distinct_rows").alias("_distinct"))
    out = headers.join(per_file, "file_path", "left").join(distinct, "file_path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_path", "dataset", "month", "header_fields",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("short_lines", zero).alias("short_lines"),
        F.coalesce("long_lines", zero).alias("long_lines"),
        F.coalesce("quoted_lines", zero).alias("quoted_lines"),
        F.coalesce(F.col("data_lines") - F.col("_distinct"), zero).alias("repeated_lines"),
    )


def file_row_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every data line among its file's data lines."""
    d = raw_lines.data_lines(tables.trip_lines(spark, data_dir)).select("file_path", "line_no")
    return row_ordinals(d, "file_path", "line_no", "row").select("file_path", "line_no", "row")


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line split into CSV fields next to its file's header."""
    p = raw_lines.parsed_lines(tables.trip_lines(spark, data_dir))
    return p.select("file_path", "line_no", "header", "fields")


# ---------------------------------------------------------------- DuckDB
_CATALOG_SQL = r"""
SELECT file_path AS file,
       nullif(regexp_extract(file_path, '([^/]*)_tripdata_([0-9]{4}-[0-9]{2})[^/]*$', 1), '') AS dataset,
       nullif(regexp_extract(file_path, '([^/]*)_tripdata_([0-9]{4}-[0-9]{2})[^/]*$', 2), '') AS month,
       sum(octet_length(encode(line)) + 1) AS size_bytes,
       count(*) - 1 AS num_records,
       list_transform(string_split(max(CASE WHEN line_no = 0 THEN line END), ','),
                      lambda x: lower(trim(x, ' "' || chr(13)))) AS schema
FROM trip_lines GROUP BY file_path
"""

BUILD_FILE_CATALOG_SQL = _CATALOG_SQL

CATALOG_TOTALS_SQL = f"""
WITH c AS ({_CATALOG_SQL})
SELECT dataset AS scope, count(*) AS files, sum(size_bytes) AS size_bytes, sum(num_records) AS num_records FROM c GROUP BY dataset
UNION ALL
SELECT 'all', count(*), sum(size_bytes), sum(num_records) FROM c
"""

HEADER_LAYOUT_INVENTORY_SQL = f"""
WITH c AS ({_CATALOG_SQL})
SELECT dataset, schema, count(*) AS files, min(month) AS first_month, max(month) AS last_month FROM c GROUP BY ALL
"""

FEED_SCHEMA_HISTORY_SQL = f"""
WITH c AS ({_CATALOG_SQL}),
p AS (SELECT *, coalesce(lag(schema) OVER (PARTITION BY dataset ORDER BY month, file), schema) AS prev FROM c)
SELECT dataset, month, file, schema,
       list_filter(prev, lambda x: NOT list_contains(schema, x)) AS removed,
       list_filter(schema, lambda x: NOT list_contains(prev, x)) AS added
FROM p
"""

FILE_ROW_ORDINALS_SQL = r"""
SELECT file_path, line_no, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS row
FROM trip_lines WHERE line_no > 0 AND regexp_replace(line, '\r$', '') <> ''
"""
