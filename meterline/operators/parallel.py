"""Keeping CPU-heavy row work spread over the cluster.

A large input already arrives in many splits; a small or single-row-group
file arrives as one.  Before CPU-heavy per-row work (CSV parsing, polygon
tests) a round-robin repartition is added only when the scan has fewer
splits than the session has cores, so big inputs pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
