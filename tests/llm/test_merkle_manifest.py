"""Manifest digests and proofs against a tree that plain Python builds."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterline.llm import queries
from meterline.llm.merkle_manifest import build_manifest, folded_root, membership_proofs, record_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last node over ``nodes``, and each one's siblings by level."""
    ways, line = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(line) > 1:
        above = []
        for start in range(0, len(line), 3):
            run = line[start : start + 3]
            digests = [d for d, _ in run]
            for place, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways[leaf].append((digests[:place], digests[place + 1 :]))
            above.append((_digest(*digests), [leaf for _, leaves in run for leaf in leaves]))
        line = above
    return line[0][0], ways


def _expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources]
    leaves = [[_leaf(i, source, lang, n, text) for i, text, lang, source, n in group] for group in groups]
    trees = [_tree(found) for found in leaves]
    root, above = _tree([top for top, _ in trees])
    expected = []
    for group, found, (subroot, ways), upper in zip(groups, leaves, trees, above):
        for (i, text, lang, source, n), leaf, way in zip(group, found, ways):
            way = way + upper
            if text is not None and zlib.crc32(str(i).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = _leaf(i, source, lang, n, text)
            for left, right in way:
                folded = _digest(*left, folded, *right)
            proof = _digest(*(d for left, right in way for d in left + right))
            expected.append((i, leaf, subroot, root, proof, folded, folded == root))
    return sorted(expected)


def _rows() -> list[tuple]:
    rows = [(i, f"line\nnumber {i}", "en", "big", i) for i in range(0, 1600, 2)]
    rows += [(i, None if i % 4 == 1 else "é\n" * i, None, f"s{i % 7}", None) for i in range(1, 60, 2)]
    return [*rows, (70_001, "", "", None, 0), (70_003, "x" * 200_000, "de", "", 200_000), (-5, "\n", "de", "lone", 1)]


@pytest.mark.parametrize("count", [1, 2, 3, 4, None])
def test_documents_match_a_plain_tree(spark, tmp_path, count):
    rows = _rows()[-count:] if count else _rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.manifest_proofs(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.manifest_proofs(spark, str(tmp_path)).count() == 0


def test_trees_of_many_segments(spark):
    # One level a segment, so that even small trees take several.
    groups = {f"g{g:02}": [_digest(f"{g} {i}") for i in range(1 + 7 * g % 40)] for g in range(11)}
    rows = [(i, name, d) for name, nodes in groups.items() for i, d in enumerate(nodes)]
    manifest = build_manifest(spark.createDataFrame(rows, "i long, g string, d string"), "g", "i", "d", levels=1)
    assert manifest.root == _tree([_tree(nodes)[0] for nodes in groups.values()])[0]
    proofs = membership_proofs(manifest)
    assert proofs.where(folded_root(F.col("row.d"), F.col("proof")) == manifest.root).count() == proofs.count() == len(rows)


def test_repeated_rows_clashing_names_and_single_requests(spark):
    # Repeated rows, NULL ids and columns named like those that the operator works with.
    rows = [(i % 5 or None, "g", _digest(str(i % 5)), i, i, "x", "y", "z") for i in range(25)]
    df = spark.createDataFrame(rows, "id long, tree string, digest string, rank long, members long, row string, place string, at string")
    manifest = build_manifest(df, "tree", "id", "digest")
    nodes = [_digest(str(i)) for i in (0, 1, 2, 3, 4) for _ in range(5)]
    assert manifest.root == _tree(nodes)[0]
    proofs = membership_proofs(manifest)
    good = proofs.where(folded_root(F.col("row.digest"), F.col("proof")) == F.col("root"))
    assert proofs.count() == good.count() == 25
    one = membership_proofs(manifest, F.col("row.rank") == 7).collect()
    assert [r["row"]["rank"] for r in one] == [7]
    records = {r.digest: r.children for r in manifest.records().collect()}
    assert all(_digest(*children) == digest for digest, children in records.items())
    assert manifest.root in records


def test_record_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([("a", None), ("a", "-"), ("a", ""), ("a1:b", "c"), ("a", "b1:c")], "x string, y string")
    found = [r[0] for r in df.select(record_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [_leaf(*r) for r in (("a", None), ("a", "-"), ("a", ""), ("a1:b", "c"), ("a", "b1:c"))]
    assert len(set(found)) == 5
