"""Near-duplicate documents by weighted shingle overlap.

Documents are compared as multisets of five-word shingles.  BagMinHash
signatures are cut into bands; documents that agree in a band become
candidates, and a candidate link counts only if the overlap computed from the
two whole texts reaches the wanted similarity.

Size of groups: documents with equal multisets are first folded into one
representative, which alone takes part in the search.  A bucket of a band is
compared in blocks of bounded size, and the bucket's first document sits in every
block and ties them together, so a bucket holding a large part of the corpus costs
time in proportion to its size.  Inside a block a maximum spanning tree over the
signatures' agreement picks the links to verify, and further trees without the links
of the earlier ones stand in where a link turns out too weak.

Blocks and trees leave some documents apart that are alike.  So every bucket that
still holds several classes is then compared whole, each of its documents with those
of all other classes: first by signature, then, where that comes near the wanted
similarity, by the whole texts.  Documents of one class are not compared again, so a
large group of copies costs little, and two classes yield one link, however many of
their documents are alike.  A bucket is cut into parts of bounded size, and each two
parts are compared by a task of their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.bag_signatures import bag, signatures, similarity
from meterline.llm.components import connected_components
from meterline.llm.words import free_name, mix, signed, texts
from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
#: Documents of a bucket that are compared with each other at once.
BLOCK = 512
#: Spanning trees per block, none sharing a link with another.
TREES = 3
#: Signatures this far below the wanted similarity (four standard errors) are not verified.
SLACK = 4 * (SIMILARITY * (1 - SIMILARITY) / (BANDS * BAND_ROWS)) ** 0.5
#: Words of a part of a bucket, and the words that a document counts for besides its own.
PART_WORDS, LEAST_WORDS = 1 << 20, 512
#: Places of documents in parts that are handed to every task; for more, the texts are shuffled.
MAX_PLACES = 500_000
#: Cells of a matrix that is filled at once.
_CELLS = 1 << 22
#: Characters whose signatures are drawn in one go.
_CHUNK = 2_000_000


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, class_id`` for every distinct id: documents linked by chains of
    near duplicates share a class, named by its smallest id.

    NULL and empty texts have no shingles and are alone in their class.  Rows
    without an id are left out.  An id that stands for several texts takes the smallest
    of their classes."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    kind = docs.schema["id"].dataType.simpleString()
    layout = f"id {kind}, bag_a long, bag_b long, n_words long, sketch binary, bands array<long>"
    signed_docs = docs.mapInArrow(_sign, layout).checkpoint()

    filled = signed_docs.where("size(bands) > 0")
    alike = [F.any_value(c).alias(c) for c in ("n_words", "sketch", "bands")]
    folded = filled.groupBy("bag_a", "bag_b").agg(F.min("id").alias("id"), *alike)
    components = connected_components(_verified(docs, _candidates(folded, kind), kind))
    members = folded.join(components, F.col("id") == F.col("node"), "left")
    members = members.withColumn("class", F.coalesce("component", "id")).drop("node", "component").checkpoint()
    joined = connected_components(_links_between_classes(docs, members, kind))
    classes = members.join(joined, F.col("class") == F.col("node"), "left")
    classes = classes.select("bag_a", "bag_b", F.coalesce("component", "class").alias("class"))
    # Rows that share an id may differ in text; the id takes the smallest class.
    named = signed_docs.select("id", "bag_a", "bag_b", (F.size("bands") > 0).alias("filled"))
    named = named.join(classes, ["bag_a", "bag_b"], "left")
    own = F.min(F.when(F.col("filled"), F.col("class")))
    return named.groupBy("id").agg(F.coalesce(own, F.col("id")).alias("class_id")).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate of smaller id in
    their class.  Rows without an id stay."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    name = free_name(docs, "later_copy")
    later = classes.where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias(name))
    return docs.join(later, docs[id_col] == later[name], "left_anti")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document a digest of its multiset, one byte of each signature
    component, and a hash of each band."""
    for batch in batches:
        found = texts(batch.column("text"))
        start = 0
        while start < len(found):
            end, size = start, 0
            while end < len(found) and (size == 0 or size + len(found[end]) <= _CHUNK):
                size, end = size + len(found[end]), end + 1
            yield _sign_some(batch.column("id").slice(start, end - start), found[start:end])
            start = end


def _sign_some(ids: pa.Array, found: list[bytes]) -> pa.RecordBatch:
    bags = [bag(text) for text in found]
    filled = np.array([len(hashes) > 0 for hashes, _ in bags])
    times = mix(signatures(bags, BANDS * BAND_ROWS).view(np.uint64))
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(bags), BANDS))
    for row in range(BAND_ROWS):
        keys = mix(keys + times.reshape(-1, BANDS, BAND_ROWS)[:, :, row])
    digests = [
        [int(mix(hashes * np.uint64(2 * lane + 1) + counts.astype(np.uint64)).sum(dtype=np.uint64)) for lane in (1, 2)]
        for hashes, counts in bags
    ]
    digest = np.array(digests, dtype=np.uint64).reshape(-1, 2)
    offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            ids,
            signed(np.ascontiguousarray(digest[:, 0])),
            signed(np.ascontiguousarray(digest[:, 1])),
            pa.array([int(counts.sum()) for _, counts in bags], pa.int64()),
            pa.array([row.tobytes() for row in times.astype(np.uint8)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), signed(np.ascontiguousarray(keys[filled]).ravel())),
        ],
        ["id", "bag_a", "bag_b", "n_words", "sketch", "bands"],
    )


def _candidates(members: DataFrame, kind: str) -> DataFrame:
    """Links ``a, b`` worth verifying between ``members`` (``id, sketch, bands``) that
    share a band."""
    entries = members.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("id", "band"), blocks)
    placed = entries.join(buckets, "band").select(
        "id", "band", F.explode(F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))).alias("block")
    )
    blocks = placed.join(members.select("id", "sketch"), "id").groupBy("band", "block")
    return blocks.applyInArrow(_trees, f"a {kind}, b {kind}").distinct()


def _links_between_classes(docs: DataFrame, members: DataFrame, kind: str) -> DataFrame:
    """Every two classes ``a, b`` of ``members`` of which two documents share a band
    and are alike."""
    size = (F.col("n_words") + LEAST_WORDS).alias("size")
    entries = members.select("id", "class", size, F.explode("bands").alias("band"))
    mixed = entries.groupBy("band").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last")
    entries = entries.join(mixed, "band", "left_semi").checkpoint()

    # A bucket's classes are laid one after the other and then cut into parts, so
    # that parts within one class need no comparison with the rest of it.
    lengths = entries.groupBy("band", "class").agg(F.sum("size").alias("length"))
    bucket = Window.partitionBy("band")
    lengths = lengths.withColumns({"end": F.sum("length").over(bucket.orderBy("class")), "whole": F.sum("length").over(bucket)})
    begin = F.col("end") - F.col("length")
    own = F.floor((begin + F.pmod(F.xxhash64("id"), F.col("length"))) / PART_WORDS)
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("whole") - 1) / PART_WORDS))
    foreign = F.filter(parts, lambda p: (p * PART_WORDS < begin) | (F.least((p + 1) * PART_WORDS, "whole") > F.col("end")))
    placed = entries.join(lengths, ["band", "class"]).withColumn("own", own).withColumn("other", F.explode(foreign))
    place = ["band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "class"]
    layout = f"band long, low long, high long, own long, id {kind}, class {kind}"
    signed_places = placed.select(*place).join(members.select("id", "sketch", "bands"), "id")
    near = signed_places.select("band", "low", "high", "own", "id", "class", "sketch", "bands").groupBy("band", "low", "high").applyInArrow(_near, layout).checkpoint()
    held_texts = docs.select("id", "text").join(bounded_broadcast(near, MAX_PLACES), "id")
    return held_texts.groupBy("band", "low", "high").applyInArrow(_alike, f"a {kind}, b {kind}").distinct()


def _sides(pair: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of each of two parts, which may be one and the same, and the
    number of each row's class."""
    own = pair.column("own").to_numpy()
    low, high = (np.flatnonzero(own == pair.column(side)[0].as_py()) for side in ("low", "high"))
    return low, high, np.unique(pair.column("class").to_numpy(), return_inverse=True)[1]


def _near(pair: pa.Table) -> pa.Table:
    """The documents of two parts that may be alike one of another class.  Two that
    share an earlier band as well are left to that one's bucket."""
    low, high, classes = _sides(pair)
    sketches = np.array([np.frombuffer(s, np.uint8) for s in pair.column("sketch").to_pylist()])
    bands = pair.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    earlier = bands[:, : int(np.argmax(bands[0] == pair.column("band")[0].as_py()))]
    kept = np.zeros(len(pair), dtype=bool)
    for row in low:
        others = high[classes[high] != classes[row]]
        others = others[(sketches[others] == sketches[row]).mean(axis=1) >= SIMILARITY - SLACK]
        others = others[~(earlier[others] == earlier[row]).any(axis=1)]
        kept[others] = True
        kept[row] |= len(others) > 0
    return pair.drop_columns(["sketch", "bands"]).filter(pa.array(kept))


def _alike(pair: pa.Table) -> pa.Table:
    """A link for each two classes of which two parts hold documents that are alike."""
    low, high, classes = _sides(pair)
    found = [_elements(text) for text in texts(pair.column("text"))]
    lengths = np.array([len(f) for f in found])
    sides = [(np.concatenate([found[i] for i in side]), np.repeat(np.arange(len(side)), lengths[side])) for side in (low, high)]
    common = np.intersect1d(*(np.unique(elements) for elements, _ in sides), assume_unique=True)
    shared = np.zeros((len(low), len(high)))
    step = max(1, _CELLS // len(pair))
    for start in range(0, len(common), step):
        some, matrices = common[start : start + step], []
        for (elements, rows), side in zip(sides, (low, high)):
            at = np.minimum(np.searchsorted(some, elements), len(some) - 1)
            held = some[at] == elements
            matrix = np.zeros((len(side), len(some)), np.float32)
            matrix[rows[held], at[held]] = 1
            matrices.append(matrix)
        shared += matrices[0] @ matrices[1].T
    alike = shared / (lengths[low][:, None] + lengths[high] - shared) >= SIMILARITY
    a, b = np.nonzero(alike & (classes[low][:, None] != classes[high]))
    _, first = np.unique(classes[low[a]] * len(pair) + classes[high[b]], return_index=True)
    named = pair.column("class")
    return pa.table({"a": named.take(pa.array(low[a[first]])), "b": named.take(pa.array(high[b[first]]))})


def _elements(text: bytes) -> np.ndarray:
    """A text's shingles as a set: the same shingle's second place differs from its first."""
    hashes, counts = bag(text)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(hashes, counts) + mix(place.astype(np.uint64)))


def _trees(block: pa.Table) -> pa.Table:
    """Maximum spanning trees over the agreement of the block's signatures,
    without links too weak to reach the wanted similarity."""
    block = block.sort_by("id")
    sketches = np.array([np.frombuffer(s, np.uint8) for s in block.column("sketch").to_pylist()])
    agreement = np.array([(sketches == s).mean(axis=1) for s in sketches])
    links = []
    for _ in range(TREES):
        tree = _spanning_tree(agreement)
        links.append(tree)
        agreement[tree[:, 0], tree[:, 1]] = agreement[tree[:, 1], tree[:, 0]] = -1
    ends, ids = np.concatenate(links), block.column("id")
    return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})


def _spanning_tree(agreement: np.ndarray) -> np.ndarray:
    n = len(agreement)
    best, via = np.full(n, -1.0), np.zeros(n, dtype=np.int64)
    outside = np.ones(n, dtype=bool)
    latest, links = 0, []
    for _ in range(n - 1):
        outside[latest] = False
        better = outside & (agreement[latest] > best)
        best[better], via[better] = agreement[latest][better], latest
        latest = int(np.argmax(np.where(outside, best, -2)))
        if best[latest] >= SIMILARITY - SLACK:
            links.append((latest, via[latest]))
    return np.array(links, dtype=np.int64).reshape(-1, 2)


def _verified(docs: DataFrame, links: DataFrame, kind: str) -> DataFrame:
    """The links whose whole texts overlap enough."""
    held = docs.select(F.col("id"), F.col("text"))
    one = links.join(held, links["a"] == held["id"]).select("a", "b", F.col("text").alias("text_a"))
    two = one.join(held, one["b"] == held["id"]).select("a", "b", "text_a", F.col("text").alias("text_b"))
    return two.mapInArrow(_similar, f"a {kind}, b {kind}")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(texts(batch.column("text_a")), texts(batch.column("text_b")))
        yield batch.select(["a", "b"]).filter(pa.array([similarity(bag(a), bag(b)) >= SIMILARITY for a, b in pairs], pa.bool_()))
