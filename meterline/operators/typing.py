"""From conformed text to typed trips.

Text is trimmed and empty text becomes NULL; missing fare components are
filled with zero where the text is empty; numbers are read leniently (``'1.0'`` is the integer 1)
and text that is not a number becomes NULL, so it passes its rule as an
empty value would.  Timestamps are checked against the trip-record pattern
on the source text and read without any time zone.  Logged values are the
trimmed source text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import feeds
from meterline.functions.trips import MONEY
from meterline.operators.validate import Rule

KEYS = ("source_file", "line_no", "month")


def _text(name: str) -> Column:
    return F.nullif(F.trim(F.col(name)), F.lit(""))


def typed_column(feed: str, name: str) -> Column:
    t = _text(name)
    number = F.col(name).try_cast("double")  # passes over spaces, and gives NULL for empty text
    if name in feeds.TIMESTAMP_COLUMNS:
        ok = F.try_to_timestamp(t, F.lit(feeds.DATETIME_FORMAT)).isNotNull()
        return F.when(ok, F.to_timestamp_ntz(t, F.lit(feeds.DATETIME_FORMAT)))
    if name in feeds.INT_COLUMNS:
        return F.when(number == F.floor(number), number.try_cast("int"))
    if name in feeds.DOUBLE_COLUMNS:
        return number
    if name in feeds.MONEY_COLUMNS:
        zero = name in feeds.CAB_ZERO_FILL or (feed == "green" and name in feeds.CAB_GREEN_ZERO_FILL)
        return F.when(t.isNull(), 0.0).otherwise(number) if zero else number
    return t


def typed(conformed: DataFrame, feed: str, keep: Sequence[str] = KEYS) -> DataFrame:
    """Typed columns (money still double, so rules see unrounded values) and
    a ``_text`` struct of the trimmed source texts."""
    cols = list(feeds.MAPPINGS[feed])
    return conformed.select(
        *keep,
        *[typed_column(feed, c).alias(c) for c in cols],
        F.struct(*[_text(c).alias(c) for c in cols]).alias("_text"),
    )


def _failed(r: Rule) -> Column:
    if r.kind == "datetime":
        return F.col(f"_text.{r.column}").isNotNull() & F.col(r.column).isNull()
    return F.col(r.column).isNotNull() & ~r.check(F.col(r.column))


def _failure_count(rules: Sequence[Rule]) -> Column:
    total = F.lit(0)
    for r in rules:
        total = total + F.when(_failed(r), F.lit(1)).otherwise(F.lit(0))
    return total


def _checked(t: DataFrame, feed: str, valid: bool) -> DataFrame:
    """The rows that pass every rule of the feed, or else those that fail one.

    They are picked by a generator: a filter would be pushed below the typed columns
    and read each of them from its text again, several times per rule."""
    failures = _failure_count(feeds.conformed_rules(feed))
    picked = F.when(failures == 0 if valid else failures > 0, F.array(F.lit(True)))
    return t.select("*", F.explode(picked).alias("_picked")).drop("_picked")


def valid_typed(t: DataFrame, feed: str) -> DataFrame:
    """Rows passing every rule of the feed, money as exact cents."""
    return _checked(t, feed, valid=True).select(
        *[F.col(c).try_cast(MONEY).alias(c) if c in feeds.MONEY_COLUMNS else F.col(c) for c in t.columns if c != "_text"]
    )


def typed_errors(t: DataFrame, feed: str, keys: Sequence[str | Column]) -> DataFrame:
    """``keys..., column, value, rule``: one entry per failing value."""
    rules = feeds.conformed_rules(feed)
    checks = [
        F.struct(F.lit(r.column).alias("column"), F.col(f"_text.{r.column}").alias("value"),
                 F.lit(r.rule_name).alias("rule"), _failed(r).alias("failed"))
        for r in rules
    ]
    exploded = _checked(t, feed, valid=False).select(*keys, F.explode(F.filter(F.array(*checks), lambda e: e["failed"])).alias("e"))
    return exploded.select(*exploded.columns[:-1], "e.column", "e.value", "e.rule")
