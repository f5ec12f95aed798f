"""Exact distinct and repeat counts without shuffling whole rows.

A first aggregation shuffles only ``(group, 64-bit row hash, count)``.  Rows
whose hash occurs once in their group are distinct for certain; only rows
whose hash repeats (true repeats plus rare hash collisions) are grouped again
on their full content, which settles collisions exactly.  Both aggregations
combine per task before the shuffle, so a row repeated millions of times
costs one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

MAX_BROADCAST_HASHES = 2_000_000
# Below this estimated input size, one shuffle of whole rows is cheaper than
# the two scans of the hash-first path.
HASH_FIRST_MIN_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _row_hash(cols: Sequence[str]) -> Column:
    # Each value is paired with its null flag so that NULLs take part.
    parts = []
    for c in cols:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return F.xxhash64(*parts)


def repeat_counts(df: DataFrame, groups: Sequence[Column | str], row_cols: Sequence[str],
                  hash_first_min_bytes: int | None = None) -> DataFrame:
    """Per group: ``rows``, ``distinct_rows`` and ``repeated_groups`` (rows
    with at least one exact copy, counted once), rows being equal when every
    column of ``row_cols`` is equal (NULLs equal).

    One checkpointed aggregation folds every hash seen once into a single
    row per group and keeps each repeated hash as its own row; that small
    result is broadcast (after a size check) to pick the candidate rows for
    the exact regrouping.  Inputs estimated below ``hash_first_min_bytes``
    are grouped on whole rows in one shuffle instead."""
    g = [F.col(c) if isinstance(c, str) else c for c in groups]
    if hash_first_min_bytes is None:
        hash_first_min_bytes = HASH_FIRST_MIN_BYTES
    if estimated_bytes(df) < hash_first_min_bytes:
        return _whole_row_counts(df, g, row_cols)
    keyed = df.select(*[c.alias(f"_g{i}") for i, c in enumerate(g)], *row_cols, _row_hash(row_cols).alias("_h"))
    gk = [f"_g{i}" for i in range(len(g))]
    by_hash = keyed.groupBy(*gk, "_h").agg(F.count(F.lit(1)).alias("_n"))
    folded = by_hash.groupBy(*gk, F.when(F.col("_n") > 1, F.col("_h")).alias("_rh")).agg(
        F.sum("_n").cast("long").alias("_rows"), F.count(F.lit(1)).alias("_hashes")
    )
    checkpoint_root(df.sparkSession)
    folded = folded.checkpoint(eager=True)
    singles = folded.where(F.col("_rh").isNull()).select(*gk, F.col("_rows"), F.col("_hashes"),
                                                       F.lit(0).cast("long").alias("_reps"))
    repeated_hashes = folded.where(F.col("_rh").isNotNull()).select(*[F.col(k).alias(f"_r{k}") for k in gk], "_rh")
    same = [F.col(k).eqNullSafe(F.col(f"_r{k}")) for k in gk]
    candidates = keyed.join(
        bounded_broadcast(repeated_hashes, MAX_BROADCAST_HASHES), [F.col("_h") == F.col("_rh"), *same], "left_semi"
    )
    exact = candidates.groupBy(*gk, "_h", *row_cols).agg(F.count(F.lit(1)).alias("_n")).groupBy(*gk).agg(
        F.sum("_n").cast("long").alias("_rows"),
        F.count(F.lit(1)).alias("_hashes"),
        F.count_if(F.col("_n") > 1).alias("_reps"),
    )
    out = singles.unionByName(exact).groupBy(*gk).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_hashes").cast("long").alias("distinct_rows"),
        F.sum("_reps").cast("long").alias("repeated_groups"),
    )
    names = df.select(*g).columns
    return out.select(*[F.col(k).alias(n) for k, n in zip(gk, names)], "rows", "distinct_rows", "repeated_groups")


def _whole_row_counts(df: DataFrame, g: Sequence[Column], row_cols: Sequence[str]) -> DataFrame:
    keyed = df.select(*[c.alias(f"_g{i}") for i, c in enumerate(g)], *row_cols)
    gk = [f"_g{i}" for i in range(len(g))]
    counted = keyed.groupBy(*gk, *row_cols).agg(F.count(F.lit(1)).alias("_n"))
    out = counted.groupBy(*gk).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )
    names = df.select(*g).columns
    return out.select(*[F.col(k).alias(n) for k, n in zip(gk, names)], "rows", "distinct_rows", "repeated_groups")
