"""Lexical search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from meterline.llm import lexical_search, queries
from meterline.llm.lexical_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _expected(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    held = [(i, _terms(text)) for i, text in docs]
    filled, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    with_term = Counter(t for _, c in held for t in c)
    expected = []
    for item, text in items:
        scored = []
        for i, counts in held:
            m = 100 - 75 + (75 * counts.total() * filled) // length if length else 0
            score = 0
            for term, times in _terms(text).items():
                if tf := counts[term]:
                    w = math.floor(1000 * math.log((2 * filled + 2) / (2 * with_term[term] + 1)))
                    score += times * w * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scored.append((-score, i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(expected)


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "The", "of", "É", "é", "a_b", "x1", f"w{rng.randint(0, 60)}"]) for _ in range(n))


def _docs() -> list[tuple]:
    rng = random.Random(5)
    docs = [(i, _prose(rng, rng.randint(0, 60))) for i in range(300)]
    # Ties by the dozen, a repeated row, and rows without text, words or id.
    docs += [(i, "w1 w2 w3") for i in range(400, 430)] + [(400, "w1 w2 w3"), (500, None), (501, ""), (502, "-- !"), (None, "w1")]
    return docs + [(600, "long " * 50_000 + "w5")]


def _items() -> list[tuple]:
    return [(1, "w1 w2 W3 w3"), (2, "The of é"), (3, None), (4, ""), (5, "missing"), (6, "w5 long w5"), (7, "a_b " * 30 + "w7")]


def test_benchmark_items(spark, tmp_path):
    spark.createDataFrame([(i, t, "x") for i, t in _docs()], "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(_items(), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_search(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(_docs(), _items())


def test_small_tiles_and_several_passes_change_nothing(spark, monkeypatch):
    for name, size in (("QUERY_TILE", 2), ("TERM_TILE", 2), ("PASS_CHARS", 20)):
        monkeypatch.setattr(lexical_search, name, size)
    docs = spark.createDataFrame(_docs(), "doc_id long, text string").repartition(5)
    found = top_documents(docs, spark.createDataFrame(_items(), "item_id long, text string"), k=4)
    assert sorted(map(tuple, found.collect())) == _expected(_docs(), _items(), 4)


def test_weights_beyond_one_exact_sum():
    # 400,000 times one term cannot be summed in one exact product.
    tile = lexical_search._query_tile(["q"], 0, {"q": Counter({b"a": 400_000, b"b": 3})}, {b"a": 25_000, b"b": 7})
    assert sum(int(part.sum()) for _, part in tile.parts) == 400_000 * 25_000 + 21
    assert all(part.sum() * lexical_search.MOST < 2**53 for _, part in tile.parts)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "_SLICE", 5)
    text = "ab, cdefghijkl é mn\to  " * 3
    assert [t for part in lexical_search._slices(text.encode()) for t in part] == [t.encode() for t in TERM.findall(text)]


def test_empty_tables_and_text_ids(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    items = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert top_documents(none, items).count() == 0
    docs = spark.createDataFrame([("é", "a"), ("z", "a"), ("y", "c")], "doc_id string, text string")
    assert top_documents(docs, items.limit(0)).count() == 0
    assert [(r.query, r["rank"], r.doc) for r in top_documents(docs, items).sort("rank").collect()] == [("q", 1, "z"), ("q", 2, "é")]
