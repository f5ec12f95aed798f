"""Per-column validation rules, a validity flag, and a long-form error log.

A rule set is data: one :class:`Rule` per checked column.  Null values pass
every rule.  The clean path only evaluates one boolean conjunction (kept in
whole-stage code generation); the error log is produced from the invalid rows
alone, one entry per failing value, so valid rows never fan out.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALID = "_valid"


@dataclass(frozen=True)
class Rule:
    column: str
    kind: str  # in_list | range | non_negative | pattern | datetime
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    pattern: str | None = None
    fmt: str | None = None
    name: str | None = None

    @property
    def rule_name(self) -> str:
        return self.name or self.kind

    def check(self, c: Column) -> Column:
        """True when a non-null value passes."""
        if self.kind == "in_list":
            return c.isin(*[v for v in self.values if v is not None])
        if self.kind == "range":
            cond = F.lit(True)
            if self.low is not None:
                cond = cond & (c >= F.lit(self.low))
            if self.high is not None:
                cond = cond & (c <= F.lit(self.high))
            return cond
        if self.kind == "non_negative":
            known = (c >= F.lit(0)) & ~F.isnan(c)  # NaN sorts above every number
            return known if self.high is None else known & (c < F.lit(self.high))
        if self.kind == "pattern":
            return c.rlike(self.pattern)
        if self.kind == "datetime":
            return F.try_to_timestamp(c, F.lit(self.fmt or "yyyy-M-d H:m:s")).isNotNull()
        raise ValueError(f"unknown rule kind {self.kind!r}")


def in_list(column: str, *values) -> Rule:
    return Rule(column, "in_list", values=tuple(values))


def in_range(column: str, low, high, name: str = "range") -> Rule:
    return Rule(column, "range", low=low, high=high, name=name)


def non_negative(column: str, below: float | None = None) -> Rule:
    """From zero up; ``below`` is the first value too large to be stored."""
    return Rule(column, "non_negative", high=below)


def pattern(column: str, regex: str) -> Rule:
    return Rule(column, "pattern", pattern=regex)


def datetime_rule(column: str, fmt: str = "yyyy-M-d H:m:s") -> Rule:
    return Rule(column, "datetime", fmt=fmt)


def passes(rule: Rule) -> Column:
    c = F.col(rule.column)
    return c.isNull() | rule.check(c)


def validity(rules: Iterable[Rule]) -> Column:
    """One boolean: every non-null value passes its rules."""
    cond = None
    for r in rules:
        p = passes(r)
        cond = p if cond is None else cond & p
    return F.lit(True) if cond is None else cond


def failure_count(rules: Iterable[Rule]) -> Column:
    """Number of failing values in a row.  Integer arithmetic rather than a
    negated conjunction keeps the optimizer from expanding the predicate."""
    total = None
    for r in rules:
        term = F.when(passes(r), F.lit(0)).otherwise(F.lit(1))
        total = term if total is None else total + term
    return F.lit(0) if total is None else total


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as log text: integers in plain digits, fractional numbers with
    exactly two decimals (half away from zero), strings trimmed of spaces."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        cents = c.try_cast(T.DecimalType(38, 2))
        return F.coalesce(cents.cast("string"), c.cast("string"))
    if isinstance(dtype, T.StringType):
        return F.trim(c)
    return c.cast("string")


def with_validity(df: DataFrame, rules: Sequence[Rule], name: str = VALID) -> DataFrame:
    return df.withColumn(name, validity(rules))


def error_entries(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str | Column]) -> DataFrame:
    """One row per failing non-null value: ``keys..., column, value, rule``.

    Rows that pass every rule are dropped before the fan-out."""
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = [
        F.struct(
            F.lit(r.column).alias("column"),
            value_text(F.col(r.column), types[r.column]).alias("value"),
            F.lit(r.rule_name).alias("rule"),
            (~passes(r)).alias("failed"),
        )
        for r in rules
    ]
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    # The failing entries are picked inside the array (a higher-order filter
    # on invalid rows only) rather than by a filter over the exploded rows,
    # which the optimizer would try to push through the generator.
    exploded = df.where(failure_count(rules) > 0).select(
        *key_cols, F.explode(F.filter(F.array(*checks), lambda e: e["failed"])).alias("e")
    )
    return exploded.select(*exploded.columns[:-1], "e.column", "e.value", "e.rule")


def drop_logged_rows(rows: DataFrame, log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows without an entry in a stored error log (anti-join on ``keys``)."""
    return rows.join(log.select(*keys).distinct(), list(keys), "left_anti")
