"""Removal of word passages that already occur earlier in the corpus.

Every run of ``width`` words is an edge of the corpus's de Bruijn graph.  Each
edge names the smallest hash of the shorter word runs inside it as its anchor,
so equal edges share an anchor wherever they stand, and a text's successive
edges of one anchor form a path.  Paths are compacted in three steps, each a
grouping that collapses on the map side and tells only the earliest holder of
each item about it:

1. anchors held by one document: their edges repeat nowhere else;
2. paths: whoever holds a path later than its first document repeats all of it.
   A path that is the only one of its anchor does not branch, and its first
   document keeps it;
3. edges of first-held paths that branch: the first document of each edge keeps it.

What a document was not told about is a repeat.  A removed word is thus always
covered by an edge that starts earlier, in a document of smaller id or before
it in the same document.  Hot passages never meet in one task, and no pairs of
documents are formed."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import free_name, mix, signed, texts, window_hashes, word_hashes

WIDTH = 20

_PIECE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


class _Edges:
    """The edges of one text: hash, second hash, and its paths."""

    def __init__(self, text: bytes, width: int):
        hashes = word_hashes(text.split())
        self.n_words = len(hashes)
        self.edge = window_hashes(hashes, width)
        n = len(self.edge)
        seed = max(1, width * 3 // 10)
        self.anchor = _sliding_min(mix(window_hashes(hashes, seed)), width - seed + 1)[:n]
        self.starts = np.flatnonzero(np.concatenate([[True], self.anchor[1:] != self.anchor[:-1]])) if n else np.empty(0, int)
        self.lengths = np.diff(np.append(self.starts, n))
        self.path_anchor = self.anchor[self.starts]
        self._hashes, self._width = hashes, width

    def second(self) -> np.ndarray:
        """An independent hash of each edge."""
        return window_hashes(mix(self._hashes + np.uint64(1)), self._width)

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each path's edges in order."""
        if not len(self.edge):
            return self.edge, self.edge
        place = np.arange(len(self.edge)) - np.repeat(self.starts, self.lengths)
        weight = mix(place.astype(np.uint64) + np.uint64(7)) | np.uint64(1)
        return tuple(np.add.reduceat(e * weight, self.starts) for e in (self.edge, self.second()))

    def spread(self, of_path: np.ndarray) -> np.ndarray:
        """One value per path as one value per edge."""
        return np.repeat(of_path, self.lengths)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def remove_repeated_passages(
    docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every word removed that lies in a run of ``width`` words
    which also starts earlier, and the new columns ``n_words`` and ``n_removed``
    (existing columns of these names are replaced).

    Words that stay keep the white space that followed them; texts without a
    repeat, empty texts and NULL stay as they are.  Rows that share an id count
    as one document and are not compared with each other.  Rows without an id
    are only compared with themselves."""
    docs = docs.drop("n_words", "n_removed")
    key = free_name(docs, "told_id")
    kind = docs.schema[id_col].dataType.simpleString()

    def told(texts: DataFrame, items: DataFrame, *names: str) -> DataFrame:
        """``texts``, each with the lists of what its document was told."""
        lists = items.groupBy("id").agg(*[F.collect_list(n).alias(free_name(docs, n)) for n in names])
        lists = lists.withColumnRenamed("id", key)
        return texts.join(lists, texts[id_col] == lists[key], "left").drop(key)

    def emit(source: DataFrame, rows: Callable, columns: list[str], *names: str) -> DataFrame:
        """Distinct ``columns`` hashes that each document puts forward."""
        fields = [free_name(docs, n) for n in names]
        schema = f"id {kind}, " + ", ".join(f"{c} long" for c in columns)
        return source.select(id_col, text_col, *fields).mapInArrow(_emitter(rows, width, len(names), columns), schema)

    known = docs.where(F.col(id_col).isNotNull())
    anchors = emit(known, _anchors, ["anchor"])
    lone = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("id")).where("n = 1")
    lone = lone.select("id", F.col("anchor").alias("lone"))

    paths = emit(told(docs, lone, "lone"), _paths, ["path", "path_b", "anchor"], "lone")
    first = paths.groupBy("anchor", "path", "path_b").agg(F.min("id").alias("id"))
    straight = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("id"), F.max("path").alias("path"))
    straight = straight.where("n = 1").select("id", F.lit(None).cast("long").alias("held"), F.col("path").alias("straight"))
    held = first.select("id", F.col("path").alias("held"), F.lit(None).cast("long").alias("straight"))
    path_news = held.union(straight)

    edges = emit(told(docs, path_news, "held", "straight"), _forked_edges, ["edge", "edge_b"], "held", "straight")
    earliest = edges.groupBy("edge", "edge_b").agg(F.min("id").alias("id")).select("id", F.col("edge").alias("earliest"))

    empty = F.lit(None).cast("long")
    news = straight.select("id", "straight", empty.alias("earliest")).union(earliest.select("id", empty, "earliest"))
    lists = [free_name(docs, n) for n in ("lone", "straight", "earliest")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return told(told(docs, lone, "lone"), news, "straight", "earliest").mapInArrow(
        _cutter(width, id_col, text_col, lists), f"{fields}, n_words long, n_removed long"
    )


def _lists(batch: pa.RecordBatch, columns: list) -> Iterator[list[np.ndarray]]:
    """Per row the hashes of each list column, empty for NULL."""
    found = [batch.column(c) for c in columns]
    for row in range(batch.num_rows):
        yield [
            c[row].values.to_numpy(zero_copy_only=False).view(np.uint64) if c[row].is_valid else np.empty(0, np.uint64)
            for c in found
        ]


def _emitter(rows: Callable, width: int, n_lists: int, columns: list[str]) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, sizes = [], []
            for text, lists in zip(texts(batch.column(1)), _lists(batch, list(range(2, 2 + n_lists)))):
                found = rows(_Edges(text, width), *lists)
                out.append(found)
                sizes.append(found.shape[1])
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), sizes)))
            joined = np.concatenate(out, axis=1) if out else np.empty((len(columns), 0), np.uint64)
            yield pa.RecordBatch.from_arrays([ids, *[signed(c) for c in joined]], ["id", *columns])

    return emit


def _anchors(edges: _Edges) -> np.ndarray:
    return np.unique(edges.path_anchor)[None, :]


def _distinct(*columns: np.ndarray) -> np.ndarray:
    _, at = np.unique(columns[0], return_index=True)
    return np.stack([c[at] for c in columns])


def _paths(edges: _Edges, lone: np.ndarray) -> np.ndarray:
    if len(lone) and np.isin(edges.path_anchor, lone).all():
        return np.empty((3, 0), np.uint64)
    path, path_b = edges.paths()
    shared = ~np.isin(edges.path_anchor, lone)
    return _distinct(path[shared], path_b[shared], edges.path_anchor[shared])


def _forked_edges(edges: _Edges, held: np.ndarray, straight: np.ndarray) -> np.ndarray:
    held = held[~np.isin(held, straight)]
    if not len(held):
        return np.empty((2, 0), np.uint64)
    forked = edges.spread(np.isin(edges.paths()[0], held))
    return _distinct(edges.edge[forked], edges.second()[forked])


def _repeats(edges: _Edges, known: bool, lone: np.ndarray, straight: np.ndarray, earliest: np.ndarray) -> np.ndarray:
    """Which edges also start earlier."""
    repeated = np.ones(len(edges.edge), dtype=bool)
    repeated[np.unique(edges.edge, return_index=True)[1]] = False
    if known:
        kept = np.isin(edges.path_anchor, lone)
        if not kept.all():
            kept |= np.isin(edges.paths()[0], straight)
            repeated |= ~(edges.spread(kept) | np.isin(edges.edge, earliest))
    return repeated


def _cutter(width: int, id_col: str, text_col: str, lists: list[str]) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n for n in batch.schema.names if n not in lists]
            known = batch.column(id_col).is_valid().to_pylist()
            found = batch.column(text_col).cast(pa.binary()).to_pylist()
            n_words, n_removed = [], []
            for row, news in enumerate(_lists(batch, lists)):
                edges = _Edges(found[row] or b"", width)
                starts = np.flatnonzero(_repeats(edges, known[row], *news))
                n_words.append(edges.n_words)
                n_removed.append(0)
                if len(starts):
                    depth = np.zeros(edges.n_words + 1, dtype=np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + width, -1)
                    kept = np.cumsum(depth)[:-1] == 0
                    n_removed[-1] = int((~kept).sum())
                    found[row] = b"".join(compress(_PIECE.findall(found[row]), kept))
            columns = [batch.column(n) for n in names]
            columns[names.index(text_col)] = pa.array(found, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, "n_words", "n_removed"]
            )

    return cut
