"""The four trip feeds: conform mappings, fills and rule sets.

``yellow`` and ``green`` are street-hail cab feeds, ``fhv`` and ``fhvhv``
for-hire feeds.  Each mapping lists, for every canonical column in output
order, the source names to try in priority order; the first one present in a
file's header is used, even when its value is empty.  A :class:`Derive`
source computes the value from several columns (here: a zone from a
longitude/latitude pair).
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass

from meterline.operators.validate import Rule, in_list, in_range, non_negative, pattern

CAB_FEEDS = ("green", "yellow")
HIRE_FEEDS = ("fhv", "fhvhv")
FEEDS = ("fhv", "fhvhv", "green", "yellow")


@dataclass(frozen=True)
class Derive:
    """A source computed by the named derivation from parameter columns."""

    name: str
    params: tuple[str, ...]


def zone(lon: str, lat: str) -> Derive:
    return Derive("zone", (lon, lat))


def _own(*names: str) -> list[tuple[str, list]]:
    return [(n, [n]) for n in names]


FHV_MAPPING = OrderedDict(
    [
        ("dispatching_base_num", ["dispatching_base_num"]),
        ("pickup_datetime", ["pickup_datetime", "pickup_date"]),
        ("dropoff_datetime", ["dropoff_datetime"]),
        ("pulocationid", ["pulocationid", "locationid"]),
        ("dolocationid", ["dolocationid"]),
        ("sr_flag", ["sr_flag"]),
    ]
)

FHVHV_MAPPING = OrderedDict(
    _own(
        "hvfhs_license_num",
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "sr_flag",
    )
)

GREEN_MAPPING = OrderedDict(
    _own("vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "ratecodeid")
    + [
        ("pulocationid", ["pulocationid", zone("pickup_longitude", "pickup_latitude")]),
        ("dolocationid", ["dolocationid", zone("dropoff_longitude", "dropoff_latitude")]),
    ]
    + _own(
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    )
)

YELLOW_MAPPING = OrderedDict(
    [
        ("vendorid", ["vendorid", "vendor_id"]),
        ("tpep_pickup_datetime", ["tpep_pickup_datetime", "pickup_datetime", "trip_pickup_datetime"]),
        ("tpep_dropoff_datetime", ["tpep_dropoff_datetime", "dropoff_datetime", "trip_dropoff_datetime"]),
        ("passenger_count", ["passenger_count"]),
        ("trip_distance", ["trip_distance"]),
        ("ratecodeid", ["ratecodeid", "rate_code"]),
        ("store_and_fwd_flag", ["store_and_fwd_flag", "store_and_forward"]),
        (
            "pulocationid",
            ["pulocationid", zone("pickup_longitude", "pickup_latitude"), zone("start_lon", "start_lat")],
        ),
        (
            "dolocationid",
            ["dolocationid", zone("dropoff_longitude", "dropoff_latitude"), zone("end_lon", "end_lat")],
        ),
        ("payment_type", ["payment_type"]),
        ("fare_amount", ["fare_amount", "fare_amt"]),
        ("extra", ["extra"]),
        ("mta_tax", ["mta_tax"]),
        ("tip_amount", ["tip_amount", "tip_amt"]),
        ("tolls_amount", ["tolls_amount", "tolls_amt"]),
        ("improvement_surcharge", ["improvement_surcharge", "surcharge"]),
        ("total_amount", ["total_amount", "total_amt"]),
        ("congestion_surcharge", ["congestion_surcharge"]),
    ]
)

MAPPINGS = {"fhv": FHV_MAPPING, "fhvhv": FHVHV_MAPPING, "green": GREEN_MAPPING, "yellow": YELLOW_MAPPING}

# Coordinate pairs of legacy cab layouts, in priority order.
PICKUP_PAIRS = (("pickup_longitude", "pickup_latitude"), ("start_lon", "start_lat"))
DROPOFF_PAIRS = (("dropoff_longitude", "dropoff_latitude"), ("end_lon", "end_lat"))


def used_names(mapping: OrderedDict) -> list[str]:
    """Every header name a mapping reads: targets, sources, derivation params."""
    names: list[str] = []
    for target, sources in mapping.items():
        names.append(target)
        for s in sources:
            names.extend(s.params if isinstance(s, Derive) else [s])
    return list(dict.fromkeys(names))


# ---------------------------------------------------------------- cleaning
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Missing fare components count as zero; the e-hail fee only on green rows.
CAB_ZERO_FILL = ("fare_amount", "extra", "mta_tax", "tolls_amount")
CAB_GREEN_ZERO_FILL = ("ehail_fee",)

ZONE_ID_MIN, ZONE_ID_MAX = 1, 265

# Dollars that no longer fit the clean tables' exact cents, decimal(18,2).
MONEY_LIMIT = 1e16

CAB_RULES: tuple[Rule, ...] = (
    in_list("vendorid", 1, 2),
    in_list("ratecodeid", 1, 2, 3, 4, 5, 6),
    in_list("payment_type", 1, 2, 3, 4, 5, 6),
    in_list("trip_type", 1, 2),
    in_list("store_and_fwd_flag", "Y", "N"),
    in_range("pulocationid", ZONE_ID_MIN, ZONE_ID_MAX),
    in_range("dolocationid", ZONE_ID_MIN, ZONE_ID_MAX),
    non_negative("passenger_count"),
    non_negative("trip_distance"),
    *[non_negative(c, below=MONEY_LIMIT) for c in MONEY_COLUMNS],
)

# Base licence: B + 5 digits; high-volume company licence: HV + 4 digits.
BASE_PATTERN = "^[Bb][0-9]{5}\\z"
LICENSE_PATTERN = "^[Hh][Vv][0-9]{4}\\z"

HIRE_RULES: tuple[Rule, ...] = (
    pattern("hvfhs_license_num", LICENSE_PATTERN),
    pattern("dispatching_base_num", BASE_PATTERN),
    in_range("pulocationid", ZONE_ID_MIN, ZONE_ID_MAX),
    in_range("dolocationid", ZONE_ID_MIN, ZONE_ID_MAX),
    in_list("sr_flag", 1),
)

# Airports reached from Midtown (pickup zones 161-164), resolved by zone name.
MIDTOWN_ZONES = (161, 162, 163, 164)
AIRPORTS = (("Newark Airport", "newark"), ("JFK Airport", "jfk"), ("LaGuardia Airport", "laguardia"))

# The five boroughs with street zones.
BOROUGHS = (
    ("Manhattan", "manhattan"),
    ("Brooklyn", "brooklyn"),
    ("Queens", "queens"),
    ("Bronx", "bronx"),
    ("Staten Island", "staten_island"),
)
INTRA_BOROUGHS = ("Manhattan", "Brooklyn")


# ------------------------------------------------- typing conformed text
# Canonical types of the conformed columns; money is exact cents.
TIMESTAMP_COLUMNS = (
    "pickup_datetime", "dropoff_datetime", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    "tpep_pickup_datetime", "tpep_dropoff_datetime",
)
INT_COLUMNS = (
    "vendorid", "ratecodeid", "pulocationid", "dolocationid", "passenger_count", "payment_type",
    "trip_type", "sr_flag",
)
DOUBLE_COLUMNS = ("trip_distance",)

# Rules on conformed text, after trimming, emptiness to NULL, fills and casts.
DATETIME_FORMAT = "yyyy-M-d H:m:s"


def conformed_rules(feed: str) -> tuple[Rule, ...]:
    """The rule set of a feed's conformed columns (timestamps must parse)."""
    from meterline.operators.validate import datetime_rule

    base = CAB_RULES if feed in CAB_FEEDS else HIRE_RULES
    cols = set(MAPPINGS[feed])
    rules = [r for r in base if r.column in cols]
    rules += [datetime_rule(c, DATETIME_FORMAT) for c in MAPPINGS[feed] if c in TIMESTAMP_COLUMNS]
    return tuple(rules)
