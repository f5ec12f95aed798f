"""Typed trip tables: fill, trim, validate, clean, and the common trip view.

Cab trips (yellow, green) and hire trips (fhv, fhvhv) arrive typed but not
cleaned.  Cleaning fills missing fare components with zero, trims codes,
keeps the rows whose every non-null value passes its rule, and stores money
as exact cents.  Every row keeps the month of its source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions import files, trips
from meterline.operators.validate import error_entries, validity

CAB_CLEAN_COLUMNS = (
    "feed", "source_file", "month", "vendorid", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "ratecodeid", "pulocationid", "dolocationid", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "payment_type", "trip_type",
)

HIRE_CLEAN_COLUMNS = (
    "feed", "source_file", "month", "hvfhs_license_num", "dispatching_base_num",
    "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid", "sr_flag",
)

LOG_COLUMNS = ("dataset", "source_file", "month", "column", "value", "rule")


def prepare_cab(df: DataFrame) -> DataFrame:
    """Zero-fill fare components (e-hail fee on green rows only), trim the
    store-and-forward flag, add the file month.  Money stays as given so the
    rules see the unrounded amounts."""
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in feeds.CAB_ZERO_FILL:
            c = F.coalesce(c, F.lit(0.0))
        elif name in feeds.CAB_GREEN_ZERO_FILL:
            c = F.when(F.col("feed") == "green", F.coalesce(c, F.lit(0.0))).otherwise(c)
        elif name == "store_and_fwd_flag":
            c = F.trim(c)
        out.append(c.alias(name))
    return df.select(*out, files.file_month("source_file").alias("month"))


def prepare_hire(df: DataFrame) -> DataFrame:
    """Trim the base and licence codes (case kept), add the file month."""
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in ("dispatching_base_num", "hvfhs_license_num"):
            c = F.trim(c)
        out.append(c.alias(name))
    return df.select(*out, files.file_month("source_file").alias("month"))


def cab_is_valid() -> Column:
    return validity(feeds.CAB_RULES)


def hire_is_valid() -> Column:
    return validity(feeds.HIRE_RULES)


def valid_cab(cab: DataFrame) -> DataFrame:
    return prepare_cab(cab).where(cab_is_valid())


def valid_hire(hire: DataFrame) -> DataFrame:
    return prepare_hire(hire).where(hire_is_valid())


def flagged_cab(cab: DataFrame, flag: str) -> DataFrame:
    """Cab rows as they are, with the column ``flag``: whether they are valid."""
    p = prepare_cab(cab.withColumn("_raw", F.struct(*cab.columns)))
    return p.select("_raw.*", cab_is_valid().alias(flag))


def clean_cab(cab: DataFrame, flag: str | None = None) -> DataFrame:
    """Valid cab rows in the clean layout, money as ``decimal(18,2)``.  With
    ``flag``, the column of :func:`flagged_cab`, rows are not checked again."""
    v = prepare_cab(cab.where(F.col(flag))) if flag else valid_cab(cab)
    cols = [
        trips.as_money(c).alias(c) if c in feeds.MONEY_COLUMNS else F.col(c)
        for c in CAB_CLEAN_COLUMNS
    ]
    return v.select(*cols)


def clean_hire(hire: DataFrame) -> DataFrame:
    return valid_hire(hire).select(*HIRE_CLEAN_COLUMNS)


def cab_errors(cab: DataFrame) -> DataFrame:
    p = prepare_cab(cab)
    return error_entries(
        p, feeds.CAB_RULES, [F.col("feed").alias("dataset"), "source_file", "month"]
    ).select(*LOG_COLUMNS)


def hire_errors(hire: DataFrame) -> DataFrame:
    p = prepare_hire(hire)
    return error_entries(
        p, feeds.HIRE_RULES, [F.col("feed").alias("dataset"), "source_file", "month"]
    ).select(*LOG_COLUMNS)


def cab_trip_view(cab: DataFrame) -> DataFrame:
    """Valid cab trips with the measures the metrics need."""
    v = valid_cab(cab)
    return v.select(
        F.col("feed").alias("dataset"),
        "month",
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        trips.receipt("feed").alias("receipt"),
        trips.as_money("tip_amount").alias("tip_amount"),
        trips.trip_seconds().alias("seconds"),
    )


def hire_trip_view(hire: DataFrame) -> DataFrame:
    v = valid_hire(hire)
    return v.select(
        F.col("feed").alias("dataset"),
        "month",
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        F.lit(None).cast("double").alias("trip_distance"),
        F.lit(None).cast(trips.MONEY).alias("receipt"),
        F.lit(None).cast(trips.MONEY).alias("tip_amount"),
        trips.trip_seconds().alias("seconds"),
    )


def all_trip_view(cab: DataFrame, hire: DataFrame) -> DataFrame:
    """Valid trips of all four feeds in one layout (money NULL for hire)."""
    return cab_trip_view(cab).unionByName(hire_trip_view(hire))
