"""Lambert conformal conic projection, both ways, as column arithmetic.

Zone polygons come in projected US survey feet.  The formulas are the
two-standard-parallel ellipsoidal ones of J. P. Snyder, *Map Projections:
A Working Manual* (USGS Professional Paper 1395, 1987), chapter 15; the inverse's latitude
is the fixed point of the conformal-latitude equation, iterated inside the
JVM with ``aggregate``.  No datum shift is applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    semi_major_m: float
    inverse_flattening: float
    parallel_1_deg: float
    parallel_2_deg: float
    origin_lat_deg: float
    central_lon_deg: float
    false_easting: float
    false_northing: float
    unit_m: float  # metres per projected unit

    @property
    def e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        p1 = math.radians(self.parallel_1_deg)
        p2 = math.radians(self.parallel_2_deg)
        p0 = math.radians(self.origin_lat_deg)
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        rho0 = self.semi_major_m * big_f * t0**n
        return n, big_f, rho0

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) of longitude and latitude in degrees; NULL at and beyond the
        poles and beyond 180 degrees."""
        n, big_f, rho0 = self.constants
        e = self.e
        ok = lon.between(-180.0, 180.0) & (lat > -90.0) & (lat < 90.0)
        phi = F.radians(lat)
        s = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - s) / (1 + s), F.lit(e / 2))
        rho = F.lit(self.semi_major_m * big_f) * F.pow(t, F.lit(n))
        theta = F.radians(lon - F.lit(self.central_lon_deg)) * n
        x = rho * F.sin(theta) / self.unit_m + self.false_easting
        y = (F.lit(rho0) - rho * F.cos(theta)) / self.unit_m + self.false_northing
        return F.when(ok, x), F.when(ok, y)

    def inverse(self, x: Column, y: Column, iterations: int = 10) -> tuple[Column, Column]:
        """(longitude, latitude) in degrees of projected (x, y)."""
        n, big_f, rho0 = self.constants
        a, e = self.semi_major_m, self.e
        dx = (x - F.lit(self.false_easting)) * F.lit(self.unit_m)
        dy = F.lit(rho0) - (y - F.lit(self.false_northing)) * F.lit(self.unit_m)
        sign = 1.0 if n > 0 else -1.0
        rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
        t = F.pow(rho / F.lit(a * big_f), F.lit(1.0 / n))
        theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.central_lon_deg)
        half_pi = math.pi / 2

        def step(phi: Column, _i: Column) -> Column:
            s = F.sin(phi)
            ratio = (F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s)
            return F.lit(half_pi) - F.lit(2.0) * F.atan(t * F.pow(ratio, F.lit(e / 2)))

        start = F.lit(half_pi) - F.lit(2.0) * F.atan(t)
        phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
        return lon, F.degrees(phi)


# Zone polygons: Lambert conformal conic on the GRS80 ellipsoid, standard
# parallels 40 deg 40 min and 41 deg 02 min N, origin 40 deg 10 min N 74 deg W,
# false easting 984250 ft, false northing 0, US survey foot = 1200/3937 m.
ZONE_PROJECTION = LambertConic(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1_deg=40 + 40 / 60,
    parallel_2_deg=41 + 2 / 60,
    origin_lat_deg=40 + 10 / 60,
    central_lon_deg=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=1200.0 / 3937.0,
)


def project_points(
    df: DataFrame, lon: str, lat: str, x: str = "x", y: str = "y", projection: LambertConic = ZONE_PROJECTION
) -> DataFrame:
    """``df`` with the projected coordinates ``x, y`` of its points in degrees."""
    return df.withColumns(dict(zip((x, y), projection.forward(F.col(lon), F.col(lat)))))


def unproject_points(
    df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat", projection: LambertConic = ZONE_PROJECTION
) -> DataFrame:
    """``df`` with the longitude and latitude in degrees of its projected points."""
    return df.withColumns(dict(zip((lon, lat), projection.inverse(F.col(x), F.col(y)))))


def reproject_rings(rings: Column, projection: LambertConic = ZONE_PROJECTION) -> Column:
    """Every vertex of an ``array<array<struct<x,y>>>`` mapped to (lon, lat)."""

    def vertex(p: Column) -> Column:
        lon, lat = projection.inverse(p["x"], p["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.transform(rings, lambda ring: F.transform(ring, vertex))
