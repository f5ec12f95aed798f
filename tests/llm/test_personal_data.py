"""Personal identifiers against plain patterns.  All texts, names and numbers are
made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from meterline.llm import queries
from meterline.llm.personal_data import find_personal_data, known_identifiers


def _luhn(text: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15),
}


def _plain(text: str) -> list[tuple[int, int, int]]:
    return [(k, *m.span()) for k, (form, ok) in enumerate(FORMS.values()) for m in re.finditer(form, text) if ok(m.group())]


def test_forms_match_plain_patterns():
    rng = random.Random(1)
    pieces = ["1", "23", "456", "0", ".", ".", "-", " ", "+", "(", ")", "a", "b@", "@", "x.y", "_", "%", "é", "4111111111111111", "255"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert known_identifiers(text) == _plain(text), text


def test_time_grows_with_the_length_alone():
    parts = ("a" * 300_000, "1 " * 100_000, "1." * 100_000, "+1" + "(" * 100_000, "@" * 50_000, "9" * 200_000)
    assert known_identifiers(" ; ".join(parts))


def _rows() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for i in range(40):
        rows.append((i, f"Hello, please call Anna at +1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)} before noon."))
    # The same words around a number without its country, and other words around another number.
    rows += [(100, "é so call Anna at 555-0142-77 before six"), (101, "built in lot 555-0142-99 by hand"), (102, "We had 555 0142 77 again")]
    return rows + [(103, None), (104, ""), (105, "mail x@y.example, x@y.example"), (105, "mail x@y.example, x@y.example")]


def test_trusted_words_reveal_further_numbers(spark):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in _rows()], "doc_id long, text string, row string, found string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    texts = dict(_rows())
    assert [(k, texts[100][s:e], i) for k, s, e, i in found[100]] == [("phone", "555-0142-77", True)]
    assert [texts[102][s:e] for _, s, e, _ in found[102]] == ["555 0142 77"]  # the same number elsewhere
    assert found[101] == found[103] == found[104] == []
    assert all(len(found[i]) == 1 and not found[i][0][3] for i in range(40))


def test_documents(spark, tmp_path):
    spark.createDataFrame(_rows(), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    names, expected = list(FORMS), []
    for i, text in _rows():
        base = sorted(_plain(text or ""), key=lambda s: (s[1], s[0]))
        joined = ",".join(f"{names[k]}:{s}:{e}" for k, s, e in base)
        expected.append((i, *(sum(k == n for k, _, _ in base) for n in range(4)), sha256(joined.encode()).hexdigest()))
    rows = result.collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(expected)
    assert {r.doc_id: r.spans for r in rows}[105] == "email:5:16,email:18:29"


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
