"""Feed and month from a monthly file's name, ``<feed>_tripdata_<YYYY>-<MM>.csv``.

The month of a trip is the month in its file's name, whatever the trip's own
timestamps say.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base name (text after the last '/'), then the feed before '_tripdata_'
# and the YYYY-MM right after it.
_NAME_PATTERN = r"([^/]*)_tripdata_([0-9]{4}-[0-9]{2})[^/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_dataset(path: Column | str) -> Column:
    """Feed name: the text before ``_tripdata_`` in the base name."""
    return F.nullif(F.regexp_extract(_col(path), _NAME_PATTERN, 1), F.lit(""))


def file_month(path: Column | str) -> Column:
    """``YYYY-MM`` label from the base name."""
    return F.nullif(F.regexp_extract(_col(path), _NAME_PATTERN, 2), F.lit(""))


def month_start(month: Column | str) -> Column:
    """First instant of a ``YYYY-MM`` month as ``timestamp_ntz``."""
    m = _col(month)
    y = F.substring(m, 1, 4).try_cast("int")
    mm = F.substring(m, 6, 2).try_cast("int")
    return F.when(
        y.isNotNull() & mm.between(1, 12),
        F.make_timestamp_ntz(y, mm, F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
    )


def file_name_filter(feed: str, month: str | None = None) -> Column:
    """A cheap predicate on ``file_path`` that Parquet can evaluate (string
    containment); the exact feed and month test follows it."""
    token = f"{feed}_tripdata_" + (month or "")
    return F.col("file_path").contains(token)
