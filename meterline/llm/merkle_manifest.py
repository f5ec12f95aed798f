"""A manifest of a dataset as a tree of digests, and proofs that a row belongs to it.

Every row has a digest, a leaf.  The leaves of one group stand in order, and every
three consecutive nodes are replaced by the digest of their digests until one is
left; the groups' last nodes are joined in the same way into the root.  Whoever
knows the root can check a row with the row and its proof alone.

The tree is kept as records from a digest to its children's digests.  Records are
bundled into segments of six levels, each found by the digest at its top, so a
request for a leaf takes one join per six levels.  Requests start together at the
root and part where the digits of their ranks differ; the children not taken are
the proof, which is turned round at the end to run from leaf to root."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

#: Nodes that are joined into one.
ARITY = 3
#: Levels of a segment, which has 3^6 = 729 nodes at its foot.
LEVELS = 6

_SEGMENT = "tree string, rank long, members long, digest string, height int, nodes array<struct<digest:string,children:array<string>>>"
_PROOF = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, as lowercase hex: ``-`` for NULL, else the
    length in UTF-8 bytes, ``:`` and the value, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """``entries``: the rows, each with ``tree`` (its group), ``rank``, ``members``
    and ``digest``.  ``groups`` and ``top``: segments by level, from the leaves up,
    of the groups' trees and of the tree above them.  ``subroots``: one row per
    group.  ``root``: the digest of everything, None without rows.  ``width``: nodes
    at the foot of a whole segment."""

    entries: DataFrame
    groups: list[DataFrame]
    top: list[DataFrame]
    subroots: DataFrame
    root: str | None
    width: int

    def records(self) -> DataFrame:
        """``digest, children`` for every inner node of the tree."""
        segments = [s.select(F.explode("nodes").alias("n")).select("n.*") for s in [*self.groups, *self.top]]
        records = self.subroots.sparkSession.createDataFrame([], "digest string, children array<string>")
        for part in segments:
            records = records.union(part)
        return records.distinct()


def build_manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str, levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows``, which hold their digests, in segments of ``levels``.

    A group's leaves ascend by ``order_col``, NULL first and equal ones by digest;
    groups ascend by the bytes of their name, NULL first.  Repeated rows are leaves
    of their own.  Further columns are kept with the entries, whatever their names.
    An empty table has no root."""
    checkpoint_root(rows.sparkSession)
    name = rows[group_col].cast("string")
    entries = rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
        rows[order_col].alias("place"),
        rows[digest_col].alias("digest"),
        F.struct(*rows.columns).alias("row"),
    )
    entries = _ranked(entries)
    groups, subroots = _grown(entries, levels)
    above = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "members").alias("row"))
    above = _ranked(above)
    top, roots = _grown(above, levels)
    root = roots.first()
    return Manifest(entries, groups, top, above, root and root["digest"], ARITY**levels)


def membership_proofs(manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """The columns of the manifest's rows in ``row``, with ``subroot``, ``root`` and
    ``proof``: from the leaf up, the digests standing left and right of the way in
    each run of siblings, joined together.

    ``wanted`` picks entries, all of them by default.  The only leaf of a manifest
    has an empty proof."""
    root, first = F.lit(manifest.root).cast("string"), F.lit(0).cast("long").alias("rank")
    top = [("", 0, manifest.root, [], "", len(manifest.top))] if manifest.root else []
    start = manifest.subroots.sparkSession.createDataFrame(
        top, f"tree string, rank long, digest string, path {_PROOF}, subroot string, steps int"
    )
    groups = _descended(start, manifest.top, manifest.subroots, manifest.width)
    steps = F.lit(0)
    for step in range(len(manifest.groups)):
        steps = F.when(F.col("row.members") > manifest.width**step, step + 1).otherwise(steps)
    groups = groups.select("row.tree", first, "digest", "path", F.col("digest").alias("subroot"), steps.alias("steps"))
    entries = manifest.entries if wanted is None else manifest.entries.where(wanted)
    found = _descended(groups, manifest.groups, entries, manifest.width)
    return found.select("row", "subroot", root.alias("root"), F.col("path").alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0, and ``members`` by ``tree``.  Rows are sorted across
    tasks, so a tree's rank is its place in a task after those of earlier tasks."""
    order = ["tree", F.col("place").asc_nulls_first(), "digest"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("tree", "digest", "row", F.monotonically_increasing_id().alias("at")).checkpoint()
    task = F.shiftright("at", 33)
    runs = placed.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("members"))
    found = placed.withColumn("task", task).join(bounded_broadcast(runs), ["tree", "task"])
    return found.select("tree", (F.col("at") + F.col("shift")).alias("rank"), "members", "digest", "row")


def _grown(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Segments by level, and ``tree, members, digest`` with each tree's last node."""
    level = leaves.select("tree", "rank", "members", "digest")
    sizes = level.where("rank = 0").select("tree", F.col("members").alias("size"))
    segments, last = [], [level.where("members = 1").select("tree", "digest")]
    while (level.agg(F.max("members")).first()[0] or 0) > 1:
        blocks = level.where("members > 1").groupBy("tree", F.floor(F.col("rank") / ARITY**levels).alias("block"))
        built = blocks.applyInArrow(lambda block: _join_nodes(block, levels), _SEGMENT).checkpoint()
        segments.append(built.select("digest", "height", "nodes"))
        level = built.select("tree", "rank", "members", "digest")
        last.append(level.where("members = 1").select("tree", "digest"))
    roots = last[0]
    for part in last[1:]:
        roots = roots.union(part)
    return segments, roots.join(sizes, "tree").select("tree", F.col("size").alias("members"), "digest")


def _join_nodes(block: pa.Table, levels: int) -> pa.Table:
    """A segment over neighbouring nodes; it has fewer levels only where the tree ends."""
    block = block.sort_by("rank")
    members, rank = block["members"][0].as_py(), block["rank"][0].as_py()
    nodes, line, height, left = [], block["digest"].to_pylist(), 0, members
    while height < levels and left > 1:
        runs = [line[i : i + ARITY] for i in range(0, len(line), ARITY)]
        line = [sha256("".join(run).encode()).hexdigest() for run in runs]
        nodes += [{"digest": digest, "children": run} for digest, run in zip(line, runs)]
        height, left = height + 1, -(-left // ARITY)
    kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
    return pa.table(
        {
            "tree": block["tree"].slice(0, 1).combine_chunks(),
            "rank": [rank // ARITY**levels],
            "members": [left],
            "digest": line,
            "height": pa.array([height], pa.int32()),
            "nodes": pa.array([nodes], kind),
        }
    )


def _descended(start: DataFrame, segments: list[DataFrame], entries: DataFrame, width: int) -> DataFrame:
    """``row, digest, path, subroot`` of the entries, from the tops of their trees."""
    for step in range(len(segments), 1, -1):
        here = start.where(F.col("steps") == step).join(segments[step - 1].dropDuplicates(["digest"]), "digest")
        opened = here.mapInArrow(lambda batches: _open(batches, width), f"tree string, rank long, digest string, path {_PROOF}, subroot string")
        start = start.where(F.col("steps") < step).unionByName(opened.withColumn("steps", F.lit(step - 1)))
    found = start.where("steps = 0").join(entries, "tree").select("row", start["digest"], "path", "subroot")
    if not segments:
        return found
    requests = (
        entries.where("members > 1")
        .groupBy("tree", F.floor(F.col("rank") / width).alias("block"))
        .agg(F.collect_list(F.struct(F.pmod("rank", F.lit(width)).alias("rank"), "row")).alias("wanted"))
        .withColumnRenamed("block", "rank")
    )
    here = start.where("steps = 1").join(segments[0].dropDuplicates(["digest"]), "digest").join(requests, ["tree", "rank"])
    row = entries.schema["row"].dataType.simpleString()
    return found.unionByName(here.mapInArrow(_answer, f"row {row}, digest string, path {_PROOF}, subroot string"))


def _open(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Every node at the foot of a segment, with its way from the root."""
    for batch in batches:
        for at in range(batch.num_rows):
            rank, height = batch["rank"][at].as_py(), batch["height"][at].as_py()
            digests, ways = _ways(batch, at, np.arange(ARITY**height))
            n = len(digests)
            yield pa.RecordBatch.from_arrays(
                [_same(batch["tree"], at, n), pa.array(rank * width + np.arange(n)), pa.array(digests), ways, _same(batch["subroot"], at, n)],
                ["tree", "rank", "digest", "path", "subroot"],
            )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The requests of a segment at the foot of a tree."""
    for batch in batches:
        for at in range(batch.num_rows):
            wanted = batch["wanted"][at].values
            ranks = pc.struct_field(wanted, "rank").to_numpy(zero_copy_only=False)
            order = np.argsort(ranks, kind="stable")
            digests, ways = _ways(batch, at, ranks[order])
            yield pa.RecordBatch.from_arrays(
                [pc.struct_field(wanted, "row").take(pa.array(order)), pa.array(digests), ways, _same(batch["subroot"], at, len(order))],
                ["row", "digest", "path", "subroot"],
            )


def _ways(batch: pa.RecordBatch, at: int, ranks: np.ndarray) -> tuple[list[str], pa.ListArray]:
    """Digests at the ascending ``ranks`` below a segment's top and the steps from
    each up to the root.  Ranks beyond the last node are left out."""
    children = {node["digest"]: node["children"] for node in batch["nodes"][at].as_py()}
    above = [(step["left"], step["right"]) for step in batch["path"][at].as_py()]
    digests: list[str] = []
    steps: list[tuple[str, str]] = []

    def descend(node: str, height: int, ranks: np.ndarray, taken: list[tuple[str, str]]) -> None:
        if height == 0:
            for _ in ranks:
                digests.append(node)
                steps.extend(reversed(taken))
                steps.extend(above)
            return
        span, run = ARITY ** (height - 1), children[node]
        cuts = np.searchsorted(ranks, np.arange(len(run) + 1) * span)
        for digit, child in enumerate(run):
            below = ranks[cuts[digit] : cuts[digit + 1]]
            if len(below):
                step = ("".join(run[:digit]), "".join(run[digit + 1 :]))
                descend(child, height - 1, below - digit * span, [*taken, step])

    height = batch["height"][at].as_py()
    descend(batch["digest"][at].as_py(), height, ranks, [])
    pairs = pa.StructArray.from_arrays([pa.array([s[side] for s in steps], pa.string()) for side in (0, 1)], ["left", "right"])
    offsets = np.arange(len(digests) + 1, dtype=np.int32) * (height + len(above))
    return digests, pa.ListArray.from_arrays(pa.array(offsets), pairs)


def _same(column: pa.Array, at: int, n: int) -> pa.Array:
    return pa.array([column[at].as_py()] * n, pa.string())
