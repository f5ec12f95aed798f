"""Zone polygons from GeoJSON files, in the layout of the table of zone shapes.

Coordinates are nested to a depth that depends on the kind of geometry, which no
single schema can state.  They are kept as text at first and read by the schema of
their own kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POLYGON = "array<array<array<double>>>"


def zone_polygons(spark: SparkSession, path: str, id_property: str = "zone_id") -> DataFrame:
    """``zone_id, part, rings`` of every polygon in the feature collections at ``path``.

    ``part`` counts a zone's polygons from 0 in the order of the file; the first ring
    is the outer boundary, the others are holes.  Third coordinates and unknown
    members are ignored.  Features without a geometry or with one that holds no
    polygon give no row.  A collection is one document, which one task reads."""
    feature = f"struct<properties:struct<`{id_property}`:string>,geometry:struct<type:string,coordinates:string>>"
    files = spark.read.schema(f"features array<{feature}>").option("multiLine", "true").json(path)
    features = files.select(F.monotonically_increasing_id().alias("file"), F.posexplode("features").alias("place", "feature"))
    geometry = F.col("feature.geometry")
    polygons = (
        F.when(geometry["type"] == "Polygon", F.array(F.from_json(geometry["coordinates"], _POLYGON)))
        .when(geometry["type"] == "MultiPolygon", F.from_json(geometry["coordinates"], f"array<{_POLYGON}>"))
    )
    zone = F.col("feature.properties")[id_property].try_cast("int")
    found = features.select(zone.alias("zone_id"), "file", "place", F.posexplode(polygons).alias("number", "polygon"))
    part = F.row_number().over(Window.partitionBy("zone_id").orderBy("file", "place", "number")) - 1

    def vertex(point: Column) -> Column:
        return F.struct(point[0].alias("x"), point[1].alias("y"))

    rings = F.transform("polygon", lambda ring: F.transform(ring, vertex))
    return found.select("zone_id", part.alias("part"), rings.alias("rings"))
