"""Search for benchmark passages in training texts, tolerant of substitutions.

Spaced seeds find the places: a mask ignores some positions of a short window,
so a hash of the others still agrees where a word was replaced.  Training and
benchmark windows are joined on these hashes; around every hit the two word
sequences are laid side by side, and the longest stretch in which enough words
agree decides.  A short item is compared over its whole length instead, and cut
into one piece more than the words that may be replaced in it, so that one piece
always stands unchanged.

The benchmark is small next to the corpus.  It is dealt into blocks of bounded
size, and each block travels to the tasks that read the texts, so the corpus
is never shuffled."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import mix, word_hashes

#: Five words each, chosen together so that a fifth of the words may be replaced.
MASKS = ("11111", "110111")
#: Least share of equal words in a stretch, and its least length; items up to it need that share over all their words.
MIN_AGREEMENT = 0.8
MIN_STRETCH = 13
#: Characters of benchmark text in one block.
BLOCK_CHARS = 8_000_000

_PUNCTUATION = string.punctuation.encode()
_FILTER_BITS = np.uint64((1 << 22) - 1)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``id_col, item_col, first_word, n_words, n_equal``: for every document
    and benchmark item that overlap, their longest common stretch, counted in
    words without punctuation.

    Letter case and ASCII punctuation don't matter.  NULL and empty texts
    overlap with nothing, nor do items of fewer than five words.  Equal rows
    give equal results."""
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (benchmark, item_col))]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, first_word long, n_words long, n_equal long"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [source.mapInArrow(_reporter(block, benchmark.schema[item_col], id_col), schema) for block in _blocks(benchmark, item_col)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The documents that overlap with no benchmark item."""
    for block in _blocks(benchmark, item_col):
        docs = docs.mapInArrow(_dropper(block, text_col), docs.schema)
    return docs


class _Block:
    """Benchmark items with an index of their seeds."""

    def __init__(self, rows: list):
        self.items = [_hashes(text) for _, text in rows]
        self.names = [name for name, _ in rows]
        seeds, owners, places = [np.empty(0, np.uint64)], [np.empty(0, int)], [np.empty(0, int)]
        self.masks = list(MASKS)
        for owner, item in enumerate(self.items):
            wanted = [(mask, None) for mask in MASKS]
            if 5 <= len(item) <= MIN_STRETCH:
                pieces = len(item) // 5 + 1
                wanted = [("1" * (len(item) // pieces), [len(item) * k // pieces for k in range(pieces)])]
            for mask, starts in wanted:
                if mask not in self.masks:
                    self.masks.append(mask)
                found = _seeds(item, mask, self.masks.index(mask))
                at = np.arange(len(found)) if starts is None else np.array(starts)
                seeds.append(found[at])
                owners.append(np.full(len(at), owner))
                places.append(at)
        order = np.argsort(np.concatenate(seeds), kind="stable")
        self.seeds, self.owners, self.places = (np.concatenate(x)[order] for x in (seeds, owners, places))
        self.filter = np.zeros(int(_FILTER_BITS) + 1, dtype=bool)
        self.filter[self.seeds & _FILTER_BITS] = True

    def overlaps(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item number, first word, words and equal words of the longest
        stretch shared with each item."""
        words = _hashes(text)
        hits = set()
        for number, mask in enumerate(self.masks):
            seeds = _seeds(words, mask, number)
            for at in np.flatnonzero(self.filter[seeds & _FILTER_BITS]):
                low, high = np.searchsorted(self.seeds, seeds[at], "left"), np.searchsorted(self.seeds, seeds[at], "right")
                hits.update(zip(self.owners[low:high].tolist(), (at - self.places[low:high]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for owner, shift in sorted(hits):
            item = self.items[owner]
            start, end = max(shift, 0), min(shift + len(item), len(words))
            _, longest, most = best.get(owner, (0, 0, 0))
            same = words[start:end] == item[start - shift : end - shift]
            if len(item) <= MIN_STRETCH:
                first, length, equal = 0, len(same), int(same.sum())
                better = equal + 1e-9 >= MIN_AGREEMENT * len(item) and equal > most
            else:
                first, length, equal = _stretch(same)
                better = length >= MIN_STRETCH and length > longest
            if better:
                best[owner] = (start + first, length, equal)
        for owner, found in best.items():
            yield owner, *found


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode().translate(None, _PUNCTUATION).split())


def _seeds(words: np.ndarray, mask: str, number: int) -> np.ndarray:
    n = len(words) - len(mask) + 1
    if n <= 0:
        return words[:0]
    seeds = np.full(n, number, dtype=np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[place : place + n]
    return mix(seeds)


def _stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, length and equal words of the longest stretch that agrees enough."""
    score = np.concatenate([[0.0], np.cumsum(equal - MIN_AGREEMENT)])
    lowest = np.minimum.accumulate(score)
    best = (0, 0, 0)
    for end in np.flatnonzero(equal) + 1:
        start = int(np.searchsorted(-lowest, -(score[end] + 1e-9), "left"))
        if end - start > best[1]:
            best = (start, int(end) - start, int(equal[start:end].sum()))
    return best


def _blocks(benchmark: DataFrame, item_col: str) -> Iterator[_Block]:
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, -(-size // BLOCK_CHARS))
    for k in range(n):
        yield _Block(items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect())


def _reporter(block: _Block, item_field, id_col: str) -> Callable:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(item_field.dataType)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *o) for row, text in enumerate(batch.column("text").to_pylist()) for o in block.overlaps(text)]
            rows, owners, firsts, lengths, equals = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array([block.names[o] for o in owners], kind),
                    *[pa.array(x, pa.int64()) for x in (firsts, lengths, equals)],
                ],
                [id_col, item_field.name, "first_word", "n_words", "n_equal"],
            )

    return report


def _dropper(block: _Block, text_col: str) -> Callable:
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [next(block.overlaps(text), None) is None for text in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return drop
