"""Point-in-polygon zone assignment as a grid equi-join.

Zone polygons (outer ring plus holes, possibly several parts per zone) are
cut into a grid of ``cell`` x ``cell`` degree cells.  A part much larger than
that starts with larger cells, each level twice as wide as the one below; only
those on its boundary with many edges are cut in four, so a country takes
thousands of cells, not millions.  For every cell a zone
part's bounding box touches, the cell keeps only the edges a point of that
cell can meet: edges whose latitude range overlaps the cell's band and that
reach the cell's west side.  The grid is one row per cell holding its
candidate parts, built from the fixed zone table and broadcast after a size
check.  A point looks up its own cell of each level in use (equi-joins, no
range join; one for zones of a city's size), then an
even-odd ray test runs over the few candidate edges: a point is in a part
when it is strictly inside the outer ring and neither inside nor on any
hole; the zone is the smallest id among the parts holding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.session import session_key

from meterline.functions.projection import ZONE_PROJECTION, LambertConic, reproject_rings

DEFAULT_CELL = 0.01  # degrees
EDGE_EPS = 1e-12  # distance under which a point counts as on an edge
START_CELLS = 32  # a part's first cells: so many at most across its longer side, give or take one
LEAF_EDGES = 16  # larger cells with more edges are cut in four
# Broadcast bound on the grid: cells and, since a cell's size is its edges,
# the edges kept over all cells (32 bytes each, so about 128 MB at most).
MAX_GRID_ROWS = 2_000_000
MAX_GRID_EDGES = 4_000_000

_grid_sizes: dict[tuple[str, str], tuple[int, int, list[int]]] = {}


def grid_edges(cands: Column) -> Column:
    return F.aggregate(
        cands, F.lit(0).cast("long"),
        lambda acc, k: acc + F.size(k["outer"]) + F.aggregate(k["holes"], F.lit(0).cast("long"),
                                                              lambda a, h: a + F.size(h)),
    )


def grid_levels(grid: DataFrame, key: str | None = None, max_rows: int = MAX_GRID_ROWS,
                max_edges: int = MAX_GRID_EDGES) -> list[tuple[int, DataFrame]]:
    """The grid's cells by level.  They are broadcast when both the cell count
    and the edge count of the whole grid are under their bounds (counted once
    per ``key``); otherwise they are joined by shuffling on the cell keys, where
    adaptive execution can split a hot cell."""
    size = _grid_sizes.get((session_key(grid.sparkSession), key)) if key else None
    if size is None:
        r = grid.agg(F.count(F.lit(1)).alias("n"), F.sum(grid_edges(F.col("cands"))).alias("e"),
                     F.sort_array(F.collect_set("level")).alias("levels")).first()
        size = (int(r["n"]), int(r["e"] or 0), r["levels"] or [0])
        if key:
            _grid_sizes[(session_key(grid.sparkSession), key)] = size
    rows, edges, levels = size
    small = rows <= max_rows and edges <= max_edges
    cells = [(level, grid.where(F.col("level") == level)) for level in levels]
    return [(level, F.broadcast(found) if small else found) for level, found in cells]


def reproject_shapes(shapes: DataFrame, projection: LambertConic = ZONE_PROJECTION) -> DataFrame:
    """``zone_id, part, rings`` with every vertex in (longitude, latitude)."""
    return shapes.select("zone_id", "part", reproject_rings(F.col("rings"), projection).alias("rings"))


def _edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring (NULL-safe on short rings)."""

    def edge(i: Column) -> Column:
        a = F.try_element_at(ring, i)
        b = F.try_element_at(ring, i + 1)
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))

    edges = F.transform(F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))), edge)
    return F.filter(edges, lambda e: e["x1"].isNotNull() & e["x2"].isNotNull())


def _clipped(cells: DataFrame, cell: float) -> DataFrame:
    """Cells with only the edges that a point in them can meet, without those
    that lie wholly outside their part; ``near`` counts the edges that reach the cell
itself, 0 for a cell wholly inside."""
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))
    margin = size * 1e-6
    x0, x1 = F.col("cx") * size - margin, (F.col("cx") + 1) * size + margin
    y0, y1 = F.col("cy") * size - margin, (F.col("cy") + 1) * size + margin

    def relevant(e: Column) -> Column:
        return (
            (F.greatest(e["y1"], e["y2"]) >= y0)
            & (F.least(e["y1"], e["y2"]) <= y1)
            & (F.greatest(e["x1"], e["x2"]) >= x0)
        )

    def meets_box(e: Column) -> Column:
        # The edge's bounding box reaches the cell (with its margin).
        return relevant(e) & (F.least(e["x1"], e["x2"]) <= x1)

    clipped = cells.select(
        "level", "cx", "cy", "zone_id",
        F.filter("outer", relevant).alias("outer"),
        F.filter(F.transform("holes", lambda r: F.filter(r, relevant)), lambda r: F.size(r) > 0).alias("holes"),
    ).where(F.size("outer") > 0)
    # A part whose boundary stays clear of the cell holds all of the cell or
    # none of it; its centre decides which.
    k = F.struct("zone_id", "outer", "holes")
    in_holes = F.aggregate("holes", F.lit(0), lambda n, h: n + F.size(F.filter(h, meets_box)))
    centre_in = _holds(k, (F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size)
    counted = clipped.withColumn("near", F.size(F.filter("outer", meets_box)) + in_holes)
    return counted.where((F.col("near") > 0) | centre_in)


def _quartered(cells: DataFrame) -> DataFrame:
    """Cells of a higher level on the boundary with many edges, cut in four; the others as they are."""
    crowded = (F.col("level") > 0) & (F.col("near") > LEAF_EDGES)

    def quarter(i: int, j: int) -> Column:
        return F.struct((F.col("level") - 1).alias("level"), (2 * F.col("cx") + i).alias("cx"), (2 * F.col("cy") + j).alias("cy"))

    quarters = F.array(*[quarter(i, j) for i in (0, 1) for j in (0, 1)])
    parts = F.when(crowded, quarters).otherwise(F.array(F.struct("level", "cx", "cy")))
    return cells.select(F.explode(parts).alias("part"), "zone_id", "outer", "holes").select("part.*", "zone_id", "outer", "holes")


def zone_grid(shapes_ll: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """``level, cx, cy, cands, inside_min``: the boundary parts meeting each cell
    (``array<struct<zone_id, outer, holes>>``) and the lowest id of the parts
    covering the whole cell.  Cells of a level are ``cell * 2^level`` wide."""
    ring = F.col("rings")[0]
    base = shapes_ll.where(F.size("rings") > 0).select(
        "zone_id",
        F.transform("rings", _edges).alias("edge_rings"),
        F.array_min(F.transform(ring, lambda p: p["x"])).alias("minx"),
        F.array_max(F.transform(ring, lambda p: p["x"])).alias("maxx"),
        F.array_min(F.transform(ring, lambda p: p["y"])).alias("miny"),
        F.array_max(F.transform(ring, lambda p: p["y"])).alias("maxy"),
    )
    side = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"), F.lit(cell))
    level = F.greatest(F.ceil(F.log2(side / (cell * START_CELLS))), F.lit(0)).cast("int")
    base = base.withColumn("level", level)
    top = base.agg(F.max("level")).first()[0] or 0

    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))
    cells = base.withColumn(
        "cx", F.explode(F.sequence(F.floor(F.col("minx") / size), F.floor(F.col("maxx") / size)))
    ).withColumn("cy", F.explode(F.sequence(F.floor(F.col("miny") / size), F.floor(F.col("maxy") / size))))
    holes = F.slice("edge_rings", 2, F.greatest(F.size("edge_rings") - 1, F.lit(0)))
    cells = _clipped(cells.select("level", "cx", "cy", "zone_id", F.col("edge_rings")[0].alias("outer"), holes.alias("holes")), cell)
    for _ in range(top):
        cells = _clipped(_quartered(cells), cell)
    # Parts holding the whole cell are summarised by their lowest id.
    return cells.groupBy("level", "cx", "cy").agg(
        F.collect_list(F.when(F.col("near") > 0, F.struct("zone_id", "outer", "holes"))).alias("cands"),
        F.min(F.when(F.col("near") == 0, F.col("zone_id"))).alias("inside_min"),
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    # Even-odd rule with a ray towards +x; half-open in y so a vertex on the
    # ray is counted once.  Written without division.
    dy = e["y2"] - e["y1"]
    d = (px - e["x1"]) * dy - (py - e["y1"]) * (e["x2"] - e["x1"])
    return ((e["y1"] > py) != (e["y2"] > py)) & (d * dy < 0)


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    d = (px - e["x1"]) * dy - (py - e["y1"]) * dx
    length = F.sqrt(dx * dx + dy * dy)
    eps = F.lit(EDGE_EPS)
    return (
        (F.abs(d) <= eps * F.greatest(length, F.lit(1e-300)))
        & (px >= F.least(e["x1"], e["x2"]) - eps) & (px <= F.greatest(e["x1"], e["x2"]) + eps)
        & (py >= F.least(e["y1"], e["y2"]) - eps) & (py <= F.greatest(e["y1"], e["y2"]) + eps)
    )


def _inside_ring(edges: Column, px: Column, py: Column) -> Column:
    return (F.size(F.filter(edges, lambda e: _crosses(e, px, py))) % 2) == 1


def _holds(k: Column, px: Column, py: Column) -> Column:
    """Strictly inside the outer ring and neither inside nor on a hole."""
    in_outer = _inside_ring(k["outer"], px, py) & ~F.exists(k["outer"], lambda e: _on_edge(e, px, py))
    in_hole = F.exists(
        k["holes"], lambda h: _inside_ring(h, px, py) | F.exists(h, lambda e: _on_edge(e, px, py))
    )
    return in_outer & ~in_hole


def _zone_of(cands: Column, inside_min: Column, px: Column, py: Column) -> Column:
    """Lowest id among the parts wholly covering the cell and the boundary
    parts holding the point; boundary parts are only tested when one of them
    could have a lower id than a covering part."""
    touch_min = F.array_min(F.transform(cands, lambda k: k["zone_id"]))
    tested = F.array_min(F.transform(F.filter(cands, lambda k: _holds(k, px, py)), lambda k: k["zone_id"]))
    settled = inside_min.isNotNull() & (touch_min.isNull() | (inside_min < touch_min))
    return F.when(settled, inside_min).otherwise(F.least(inside_min, tested))


# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def coordinate(text_value: Column) -> Column:
    """A coordinate from text: NULL unless a finite, non-zero decimal number."""
    t = F.trim(text_value)
    v = t.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT) & finite & (v != 0), v)


def point_cell(lon: Column, lat: Column, cell: float) -> tuple[Column, Column]:
    ok = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    c = F.lit(cell)
    return (
        F.when(ok, F.floor(lon / c)).cast("long"),
        F.when(ok, F.floor(lat / c)).cast("long"),
    )


def assign_zone(df: DataFrame, lon: str, lat: str, out: str, grid: DataFrame,
                cell: float = DEFAULT_CELL, grid_key: str | None = None) -> DataFrame:
    """Left join of points to the zone grid: adds ``out`` (int, NULL when the
    point is NULL or in no zone).  The row count is unchanged.  ``grid_key``
    names a grid that does not change within the session, so its size is
    checked once."""
    tag = f"_{out}"
    joined, found = df, []
    for level, cells in grid_levels(grid, grid_key):
        names = {name: f"{tag}_{name}{level}" for name in ("cx", "cy", "cands", "inside_min")}
        g = cells.select(*[F.col(name).alias(alias) for name, alias in names.items()])
        px, py = f"{tag}_px{level}", f"{tag}_py{level}"
        cx, cy = point_cell(F.col(lon), F.col(lat), cell * 2**level)
        joined = joined.withColumn(px, cx).withColumn(py, cy).join(
            g, (F.col(px) == F.col(names["cx"])) & (F.col(py) == F.col(names["cy"])), "left"
        )
        cands, inside = F.col(names["cands"]), F.col(names["inside_min"])
        zone = F.when(cands.isNotNull(), _zone_of(cands, inside, F.col(lon), F.col(lat)))
        found.append(f"{tag}_{level}")
        joined = joined.withColumn(found[-1], zone).drop(px, py, *names.values())
    lowest = F.least(*found) if len(found) > 1 else F.col(found[0])
    return joined.withColumn(out, lowest).drop(*found)
