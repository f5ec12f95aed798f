"""Per-trip measures: durations, pickup hour, receipts, speed.

Durations subtract the two zone-less timestamps, so they never depend on the
session time zone; a trip across a clock change keeps its wall-clock length.
Money is summed as ``decimal(18,2)`` so totals are exact and independent of
the order in which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Receipt parts shared by every cab feed; green adds its e-hail fee.
RECEIPT_PARTS = ("fare_amount", "extra", "mta_tax", "tolls_amount")
GREEN_EXTRA_PARTS = ("ehail_fee",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_seconds(pickup: Column | str = "pickup_datetime", dropoff: Column | str = "dropoff_datetime") -> Column:
    """Signed duration in seconds as ``decimal(18,6)``; NULL if either end is."""
    return (_col(dropoff) - _col(pickup)).cast("interval second").cast("decimal(18,6)")


def trip_minutes(pickup: Column | str = "pickup_datetime", dropoff: Column | str = "dropoff_datetime") -> Column:
    """Signed duration in minutes (zero and negative kept)."""
    return (trip_seconds(pickup, dropoff).cast("double") / F.lit(60.0))


def pickup_hour(pickup: Column | str = "pickup_datetime") -> Column:
    return F.hour(_col(pickup))


def as_money(c: Column | str) -> Column:
    """A dollar amount as exact cents, rounded half away from zero; NULL for
    an amount too large for the type rather than a failed job."""
    return _col(c).try_cast(MONEY)


def receipt(feed: Column | str = "feed", parts: Sequence[str] = RECEIPT_PARTS,
            green_parts: Sequence[str] = GREEN_EXTRA_PARTS) -> Column:
    """Fare receipt: fare + extra + MTA tax + tolls, plus the e-hail fee on
    green trips; missing parts count as zero.  Tips and surcharges are not
    part of it."""
    total = None
    for p in parts:
        term = F.coalesce(as_money(p), F.lit(0).cast(MONEY))
        total = term if total is None else total + term
    green = None
    for p in green_parts:
        term = F.coalesce(as_money(p), F.lit(0).cast(MONEY))
        green = term if green is None else green + term
    if green is not None:
        total = total + F.when(_col(feed) == "green", green).otherwise(F.lit(0).cast(MONEY))
    return total.try_cast(MONEY)


def speed(distance: Column | str = "trip_distance", minutes: Column | str = "minutes") -> Column:
    """Miles per minute; NULL when the duration is zero or unknown."""
    m = _col(minutes)
    return F.when(m != 0, _col(distance) / m)
