"""BagMinHash signatures of word-shingle multisets.

A shingle that occurs w times has weight w.  Weights are discretised into unit
levels, and every (shingle, level, component) has its own Poisson process on
the time axis, drawn from the shingle's hash.  A component's value is the
earliest arrival over the levels that the document's weights reach, so two
documents agree in a component with probability

    sum(min(w1, w2)) / sum(max(w1, w2)),

their weighted Jaccard similarity.  Levels are drawn in blocks that double in
length, (0,1], (1,2], (2,4], ...: one process covers a whole block and each
arrival names its level, so a heavy shingle costs the logarithm of its weight.
Arrivals after the time by which every component is filled are never drawn."""

from __future__ import annotations

import numpy as np

from meterline.llm.words import mix, window_hashes, word_hashes

SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag(text: bytes, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts.  A text of fewer words is one
    shingle of all its words; one without words has none."""
    found = text.split()
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(window_hashes(word_hashes(found), min(shingle_words, len(found))), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    whole = a[1].sum() + b[1].sum() - shared
    return float(shared / whole) if whole else 0.0


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Arrival times, one row of ``size`` components per bag.  Empty bags keep
    infinite values."""
    times = np.full(len(bags) * size, np.inf)
    total = np.array([counts.sum() for _, counts in bags], dtype=float)
    horizon = (np.log(size) + 3) / np.maximum(total, 1)
    open_bags = np.flatnonzero(total > 0)
    while len(open_bags):
        shingles = np.concatenate([bags[i][0] for i in open_bags])
        counts = np.concatenate([bags[i][1] for i in open_bags])
        owner = np.repeat(open_bags, [len(bags[i][0]) for i in open_bags])
        first, block = 0, 0
        while len(shingles):
            _arrivals(times, size, shingles, counts, owner, horizon, first, block)
            first, block = (1 if block == 0 else first * 2), block + 1
            heavy = counts > first
            shingles, counts, owner = shingles[heavy], counts[heavy], owner[heavy]
        unfilled = np.isinf(times.reshape(-1, size)[open_bags]).any(axis=1)
        open_bags = open_bags[unfilled]
        horizon[open_bags] *= 2
    return times.reshape(-1, size)


def _arrivals(times, size, shingles, counts, owner, horizon, first, block) -> None:
    """Draw one block's arrivals, levels first+1 to 2*first (1 for the first
    block), and keep each component's earliest."""
    length = max(first, 1)
    state = mix(shingles + np.uint64(block * int(_STEP) & 0xFFFFFFFFFFFFFFFF))
    clock, end = np.zeros(len(state)), horizon[owner]
    while len(state):
        state = mix(state + _STEP)
        clock = clock - np.log(((state >> np.uint64(11)) + np.float64(0.5)) * 2.0**-53) / (size * length)
        live = clock < end
        state, clock, end, counts, owner = state[live], clock[live], end[live], counts[live], owner[live]
        drawn = mix(state ^ _STEP)
        level = first + 1 + ((drawn >> np.uint64(32)) % np.uint64(length)).astype(np.int64)
        reached = level <= counts
        at = owner * size + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, at[reached], clock[reached])
