"""Scoring texts by cross-entropy difference.

Two word bigram models, one of target texts and one of all texts, are estimated
alike and over one vocabulary: every word of the corpus, however rare.  A
text's score is the mean over its words of

    loss under the target model - loss under the background model

so texts that resemble the target more than the corpus score below zero.  A
text's own words are taken out of the counts that judge it: else every rare
phrase of a target text would speak for it, and of any other text against it.

Counting: texts are taken in batches.  Each batch asks once for the corpus
counts of each of its distinct words and word pairs, so a phrase that stands in
every text costs one entry per batch.  The questions are dealt out by hash and
answered where all batches' counts of a phrase meet; the answers go back to the
batch, whose words have travelled along as numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import mix, signed, word_hashes
from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

#: Added to every word's count, so that unseen words keep some probability.
SMOOTHING = 0.1
#: Words' worth of trust that a pair's probability puts in its second word alone.
PRIOR = 10.0
#: Ids of target texts that are handed to every task; for more, the texts are shuffled.
MAX_TARGET_IDS = 2_000_000
#: Characters of a batch.
BATCH = 16_000_000
#: Phrases are dealt out into so many parts, or more once a part would stand for over PART_WORDS words.
PARTS, PART_WORDS = 256, 16_000_000
#: Stands before the first word of every text.
_START = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_chars, score`` per row of ``docs``; ``target`` holds the ids
    of the target texts.

    NULL texts and texts without words score NULL.  A missing or empty target
    leaves its model to the smoothing alone, which is defined but says little.
    Equal rows are counted and scored each."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = target.select(F.col(id_col).alias("target_id")).distinct()
    marked = texts.join(bounded_broadcast(chosen, MAX_TARGET_IDS), F.col("id") == F.col("target_id"), "left")
    marked = marked.select("id", "text", F.col("target_id").isNotNull().alias("in_target"))
    kind = texts.schema["id"].dataType.simpleString()

    words = marked.mapInArrow(_vocabulary(BATCH), "word long, n_target long, n_all long")
    words = words.groupBy("word").agg(F.sum("n_target").alias("n_target"), F.sum("n_all").alias("n_all"))
    size, *totals = words.agg(F.count(F.lit(1)), F.sum("n_target"), F.sum("n_all")).first()
    totals = [n or 0 for n in totals]

    parts = max(PARTS, ceil(totals[1] / PART_WORDS))
    packed = "batch long, part long, phrases binary, n_target binary, n_all binary"
    held = f"ids array<{kind}>, in_target array<boolean>, n_chars array<long>, n_words array<long>, vocabulary binary, words binary"
    asked = marked.mapInArrow(_asker(BATCH, parts), f"{packed}, {held}")
    answered = asked.groupBy("part").applyInArrow(_answer, f"{packed}, {held}")
    scored = answered.groupBy("batch").applyInArrow(_scorer(size, totals), f"id {kind}, n_chars long, score double")
    return scored.withColumnRenamed("id", id_col)


def _batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[int], np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` characters with the characters and words of
    each text and all words' hashes."""
    for batch in batches:
        start, chars, found = 0, [], []
        for row, text in enumerate(batch.column("text")):
            text = text.as_py() or ""
            chars.append(len(text))
            found.append(word_hashes(text.lower().encode("utf-8", "replace").split()))
            if sum(chars) >= size or row == batch.num_rows - 1:
                yield batch.slice(start, len(chars)), chars, np.array([len(f) for f in found]), np.concatenate(found)
                start, chars, found = row + 1, [], []


def _vocabulary(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, lengths, hashes in _batches(batches, size):
            words, where = np.unique(hashes, return_inverse=True)
            target, everywhere = _counts(where, np.repeat(_flags(rows.column("in_target")), lengths), len(words))
            yield pa.RecordBatch.from_arrays([signed(words), pa.array(target), pa.array(everywhere)], ["word", "n_target", "n_all"])

    return count


def _flags(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=bool)


def _counts(where: np.ndarray, in_target: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(where[in_target], minlength=size), np.bincount(where, minlength=size)


def _phrases(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct phrases of a batch in the order of their hashes; of each text's
    start and words, followed by each text's pairs, the phrase and the text;
    and where the first word of each pair stands among the former."""
    texts = np.flatnonzero(lengths)
    starts = (np.cumsum(lengths) - lengths)[texts]
    single = np.insert(hashes, starts, _START)
    of_single = np.repeat(texts, lengths[texts] + 1)
    second = np.delete(np.arange(len(single)), starts + np.arange(len(texts)))
    pairs = mix(single[second - 1] * _FACTOR + single[second])
    phrases, where = np.unique(np.concatenate([single, pairs]), return_inverse=True)
    return phrases, where, np.concatenate([of_single, of_single[second]]), second - 1


def _pack(values: np.ndarray) -> bytes:
    """Bytes of like weight side by side, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _squeeze(values: np.ndarray) -> bytes:
    packed = _pack(values)
    return len(packed).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True)


def _unsqueeze(packed: bytes, kind: type) -> np.ndarray:
    return _unpack(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), kind)


def _asker(size: int, parts: int) -> Callable:
    """Per batch one row that holds its texts as numbers, and a row of questions for
    each part: hashes of phrases with the batch's own counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        bounds = np.array([(part << 64) // parts for part in range(1, parts)], dtype=np.uint64)
        for number, batch in enumerate(_batches(batches, size), first):
            yield _questions(number, bounds, *batch)

    return ask


def _questions(
    number: int, bounds: np.ndarray, rows: pa.RecordBatch, chars: list[int], lengths: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    """The rows of one batch.  Its work arrays end here, before the next batch is read."""
    phrases, where, text, _ = _phrases(hashes, lengths)
    target, everywhere = _counts(where, _flags(rows.column("in_target"))[text], len(phrases))
    cuts = [0, *np.searchsorted(phrases, bounds).tolist(), len(phrases)]
    asked = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]

    vocabulary, word, n = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")  # frequent words get small numbers
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)

    none = [None] * len(asked)
    columns = {
        "batch": pa.array([number] * (len(asked) + 1), pa.int64()),
        "part": pa.array([*(part for part, _, _ in asked), -1 - number], pa.int64()),
        "phrases": pa.array([*(_pack(phrases[a:b]) for _, a, b in asked), None], pa.binary()),
        "n_target": pa.array([*(_squeeze(target[a:b]) for _, a, b in asked), None], pa.binary()),
        "n_all": pa.array([*(_squeeze(everywhere[a:b]) for _, a, b in asked), None], pa.binary()),
        "ids": pa.array([*none, rows.column("id").to_pylist()], pa.list_(rows.column("id").type)),
        "in_target": pa.array([*none, rows.column("in_target").to_pylist()], pa.list_(pa.bool_())),
        "n_chars": pa.array([*none, chars], pa.list_(pa.int64())),
        "n_words": pa.array([*none, lengths.tolist()], pa.list_(pa.int64())),
        "vocabulary": pa.array([*none, _pack(vocabulary[order])], pa.binary()),
        "words": pa.array([*none, _squeeze(rank[word])], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _answer(part: pa.Table) -> pa.Table:
    """The corpus counts of the phrases that each batch asks for; texts pass."""
    if part.column("part")[0].as_py() < 0:
        return part
    asked = [_unpack(p, np.uint64) for p in part.column("phrases").to_pylist()]
    phrases, where = np.unique(np.concatenate(asked), return_inverse=True)
    cuts = np.cumsum([len(a) for a in asked])[:-1]
    for name in ("n_target", "n_all"):
        counts = np.concatenate([_unsqueeze(n, np.int64) for n in part.column(name).to_pylist()])
        whole = np.zeros(len(phrases), np.int64)
        np.add.at(whole, where, counts)
        answers = pa.array([_squeeze(a) for a in np.split(whole[where], cuts)], pa.binary())
        part = part.set_column(part.schema.get_field_index(name), name, answers)
    return part.set_column(part.schema.get_field_index("phrases"), "phrases", pa.nulls(len(part), pa.binary()))


def _scorer(size: int, totals: list[int]) -> Callable:
    """Scores of a batch's texts; the corpus has ``size`` distinct words, and
    ``totals`` words in the target and in all."""

    def score(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("part")
        texts, answers = batch.slice(0, 1).to_pylist()[0], batch.slice(1)
        lengths, in_target = np.array(texts["n_words"]), np.array(texts["in_target"], dtype=bool)
        hashes = _unpack(texts["vocabulary"], np.uint64)[_unsqueeze(texts["words"], np.uint32)]
        phrases, where, text, first = _phrases(hashes, lengths)
        _, at, own = np.unique(text * len(phrases) + where, return_inverse=True, return_counts=True)
        own, single = own[at], len(hashes) + np.count_nonzero(lengths)
        losses = []
        for name, total, counted in zip(("n_target", "n_all"), totals, (in_target, np.ones(len(lengths), dtype=bool))):
            counts = np.concatenate([own[:0], *(_unsqueeze(n, np.int64) for n in answers.column(name).to_pylist())])
            others = counts[where] - own * counted[text]
            words = total - (lengths * counted)[text[single:]]
            alone = (others[first + 1] + SMOOTHING) / (words + SMOOTHING * size)
            losses.append(-np.log((others[single:] + PRIOR * alone) / (others[first] + PRIOR)))
        sums = np.bincount(text[single:], losses[0] - losses[1], len(lengths))
        scores = pa.array(sums / np.maximum(lengths, 1), pa.float64(), mask=lengths == 0)
        ids = pa.array(texts["ids"], batch.schema.field("ids").type.value_type)
        return pa.table({"id": ids, "n_chars": pa.array(texts["n_chars"], pa.int64()), "score": scores})

    return score
