"""Ranked lexical search: the best documents for each of many queries.

A document's score for a query is the sum of integer term scores, the same on every
machine.  Queries are cut into tiles with a compact vocabulary of their own, and
tasks go over the documents in tiles as well; the scores of a pair of tiles are
one dense matrix product.  It runs in floating point, so a vocabulary is cut where a
sum could reach 2^53: each product is exact, and the parts are added as integers.

Tasks keep the best documents of each query, ties included, so what they hand on
grows with the number of tasks and not with that of documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.words import texts
from meterline.session import checkpoint_root

#: Characters of query text searched in one pass over the documents.
PASS_CHARS = 50_000_000
#: Queries and documents of a tile.
QUERY_TILE, DOCUMENT_TILE = 512, 256
#: Terms of a vocabulary tile.
TERM_TILE = 4096
#: What a term can add to a score at most, per unit of its weight.
MOST = 1_000_000
EXACT = 2**53
#: Bytes of a text whose terms are held at once.
_SLICE = 4_000_000

_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def top_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """``query, rank, doc, score``: the ``k`` documents with the highest scores above 0
    for every query, equal scores by ascending id.

    Terms are runs of letters and digits, with A-Z in lower case; characters beyond
    ASCII count as letters.  Every row counts in the statistics, repeated ones each
    time; rows without an id are not ranked, and of repeated rows each takes a rank.
    NULL and empty texts have no terms and match nothing.  Query rows that share an
    id are searched as one text; queries without an id are left out.  A text of any
    length is read in slices.

    Query texts are held by the driver and the tasks up to ``PASS_CHARS`` characters;
    more of them take further passes over the documents."""
    checkpoint_root(docs.sparkSession)
    ids, query_ids = docs.schema[id_col].dataType.simpleString(), queries.schema[query_id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], f"query {query_ids}, doc {ids}, score long")
    for block in _passes(queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).alias("text"))):
        found = found.union(_search(docs, block, k, found.schema.simpleString()))
    # Few rows per task and query; dealing them out first keeps a query's rows off one task.
    order = [F.col("score").desc(), F.col("doc")]
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*order)
    found = found.withColumn("place", F.row_number().over(part)).where(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return found.select("query", rank.alias("rank"), "doc", "score").where(F.col("rank") <= k)


def _passes(queries: DataFrame) -> Iterator[dict[object, Counter]]:
    """Terms of the queries by id, a bounded number of characters at a time."""
    block: dict[object, Counter] = {}
    size = 0
    for row in queries.where("query IS NOT NULL").sort("query").toLocalIterator():
        if size > PASS_CHARS and row["query"] not in block:
            yield block
            block, size = {}, 0
        found = block.setdefault(row["query"], Counter())
        for terms in _slices((row["text"] or "").encode()):
            found.update(terms)
        size += len(row["text"] or "")
    if block:
        yield block


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number at a time."""
    start = 0
    while start < len(text):
        end = start + _SLICE
        part = text[start:end].translate(_TERM_BYTES)
        if end < len(text) and (cut := part.rfind(b" ") + 1):
            part = part[:cut]
        elif end < len(text):  # one term longer than a slice: take it whole
            rest = text[start:].translate(_TERM_BYTES)
            part = rest[: (rest.find(b" ") + 1) or None]
        yield part.split()
        start += len(part)


@dataclass(frozen=True)
class QueryTile:
    """Some queries, the terms that they hold, and in ``parts`` how much of each
    term's weight a query carries: matrices over ranges of the terms."""

    queries: np.ndarray
    terms: list[bytes]
    parts: list[tuple[np.ndarray, np.ndarray]]


def _search(docs: DataFrame, queries: dict[object, Counter], k: int, schema: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(sorted(set().union(*queries.values())))
    counted = docs.mapInArrow(_counter(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in counted}
    filled, length = counts.pop(-1, 0), counts.pop(-2, 0)
    weights = {
        vocabulary.value[term]: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for term, n in counts.items()
    }
    ids = list(queries)
    tiles = spark.sparkContext.broadcast(
        [_query_tile(ids, at, queries, weights) for at in range(0, len(ids), QUERY_TILE)]
    )
    names = spark.createDataFrame(list(enumerate(ids)), f"number long, {schema.removeprefix('struct<').split(',')[0].replace(':', ' ')}")
    kind = docs.schema["doc"].dataType.simpleString()
    best = docs.mapInArrow(_ranker(tiles, filled, length, k), f"number long, doc {kind}, score long").checkpoint()
    return best.join(F.broadcast(names), "number").select("query", "doc", "score")


def _counter(vocabulary):
    """Counts per task: documents with each term by its number, documents with any
    term at -1, terms of all documents at -2."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary.value)}
        known = frozenset(number)
        held: Counter = Counter()
        for batch in batches:
            for text in texts(batch["text"]):
                length, present = 0, set()
                for terms in _slices(text):
                    length += len(terms)
                    present |= known.intersection(terms)
                held.update(present)
                held[-1] += length > 0
                held[-2] += length
        keys = [number.get(term, term) for term in held]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(held.values(), pa.int64())], ["term", "n"])

    return count


def _query_tile(ids: list, at: int, queries: dict[object, Counter], weights: dict[bytes, int]) -> QueryTile:
    chosen = range(at, min(at + QUERY_TILE, len(ids)))
    terms = sorted(t for t in set().union(*(queries[ids[i]] for i in chosen)) if weights.get(t))
    times = np.array([[queries[ids[i]][t] for t in terms] for i in chosen], dtype=np.int64).reshape(len(chosen), -1)
    carried = times * np.array([weights[t] for t in terms], dtype=np.int64)
    parts, start = [], 0
    most = EXACT // MOST - 1
    while start < len(terms):
        sums = np.cumsum(carried[:, start : start + TERM_TILE], axis=1).max(axis=0)
        end = start + max(1, int(np.searchsorted(sums, most, side="right")))
        columns, part = np.arange(start, end), carried[:, start:end]
        while part.max() > most:  # one term repeated so often that it fills several sums
            parts.append((columns, np.minimum(part, most).astype(np.float64)))
            part = part - np.minimum(part, most)
        parts.append((columns, part.astype(np.float64)))
        start = end
    return QueryTile(np.array(chosen), terms, parts)


def _ranker(tiles, filled: int, length: int, k: int):
    """The best documents of each query among those of a task."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [{term: i for i, term in enumerate(tile.terms)} for tile in tiles.value]
        known = frozenset().union(*places)
        best: dict[int, list[tuple[int, object]]] = {}
        kind = None
        for batch in batches:
            kind = batch["doc"].type
            ids, found = batch["doc"].to_pylist(), texts(batch["text"])
            for start in range(0, len(ids), DOCUMENT_TILE):
                held = []
                for doc, text in zip(ids[start : start + DOCUMENT_TILE], found[start : start + DOCUMENT_TILE]):
                    n, counts = 0, Counter()
                    for terms in _slices(text):
                        n += len(terms)
                        counts.update(filter(known.__contains__, terms))
                    if counts and doc is not None:
                        held.append((doc, 25 + 75 * n * filled // length, counts))
                for tile, place in zip(tiles.value, places):
                    _keep_best(best, tile, place, held, k)
        rows = [(q, doc, score) for q, kept in best.items() for score, doc in ((-s, d) for s, d in kept)]
        if rows:
            numbers, docs, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(docs, kind), pa.array(scores, pa.int64())], ["number", "doc", "score"]
            )

    return rank


def _keep_best(best: dict, tile: QueryTile, place: dict[bytes, int], held: list, k: int) -> None:
    """Score a tile of documents for a tile of queries, and keep the ``k`` best of each."""
    if not held or not place:
        return
    impacts = np.zeros((len(place), len(held)))
    for column, (_, m, counts) in enumerate(held):
        for term, tf in counts.items():
            row = place.get(term)
            if row is not None:
                impacts[row, column] = 1_000_000_000 * tf // (1000 * tf + 8 * m)
    scores = np.zeros((len(tile.queries), len(held)), dtype=np.int64)
    for rows, weights in tile.parts:
        scores += (weights @ impacts[rows[0] : rows[-1] + 1]).astype(np.int64)
    floor = np.array([-best[q][-1][0] if len(best.get(q, ())) == k else 1 for q in tile.queries.tolist()])
    for at in np.flatnonzero((scores >= floor[:, None]).any(axis=1)).tolist():
        query = int(tile.queries[at])
        new = [(-int(scores[at, j]), held[j][0]) for j in np.flatnonzero(scores[at] >= floor[at])]
        best[query] = nsmallest(k, best.get(query, []) + new)
