"""Broadcast joins only behind a checked size.

A side is broadcast only when its row count is known to be under a bound;
otherwise the join is left to the planner (shuffle join, with AQE free to
re-plan).  Counting a plain Parquet scan reads only footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import session_key

# Default bound on rows of a broadcast side.  Dimension rows here are a few
# hundred bytes, so this keeps a broadcast well under 100 MB.
DEFAULT_MAX_ROWS = 200_000

_known_counts: dict[tuple[str, str], int] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, key: str | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    ``key`` names a side whose size does not change within a session (a
    dimension table path) so that its count is taken once."""
    n = None
    if key is not None:
        n = _known_counts.get((session_key(df.sparkSession), key))
    if n is None:
        n = df.count()
        if key is not None:
            _known_counts[(session_key(df.sparkSession), key)] = n
    return F.broadcast(df) if n <= max_rows else df
