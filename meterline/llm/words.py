"""Words of a text, as Spark columns and as hash arrays inside Python tasks.

A word is a longest run of characters other than the ASCII white space
characters (space, tab, newline, vertical tab, form feed, carriage return).
``bytes.split()`` cuts UTF-8 text at exactly these, so both forms agree."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_FACTOR = 0x9E3779B97F4A7C15
_MASK = 0xFFFFFFFFFFFFFFFF


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column, empty for NULL."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(found: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    values = np.empty(len(found), dtype=object)
    values[:] = found
    return pd.util.hash_array(values, categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words.

    Hashes of 1, 2, 4, ... words are joined until they span the width, so the
    work grows with its logarithm."""
    n = len(hashes)
    if n < width:
        return hashes[:0]
    whole, done = None, 0
    block, span, factor = hashes, 1, _FACTOR
    while True:
        if width & span:
            if whole is None:
                whole, done = block, span
            else:
                m = n - done - span + 1
                whole, done = whole[:m] * np.uint64(factor) + block[done : done + m], done + span
        if span * 2 > width:
            return mix(whole[: n - width + 1])
        m = n - 2 * span + 1
        block = block[:m] * np.uint64(factor) + block[span : span + m]
        factor, span = factor * factor & _MASK, span * 2


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as the signed longs that Spark stores."""
    return pa.array(values.view(np.int64))
