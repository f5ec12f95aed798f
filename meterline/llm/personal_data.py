"""Personal identifiers in texts: by form, and by the words that they stand between.

Mail and network addresses, card and phone numbers are found by their form.  They
are the seeds of a search for identifiers whose form alone proves nothing, such as
a card number with a wrong digit or a phone number without its country.  The words
around an identifier are its patterns.  A pattern is trusted as far as the
identifiers standing in it are known ones; an unknown one is trusted as far as its
patterns are; both are weighed in turns, over a graph of distinct patterns and
identifiers, so a text that is copied a thousand times counts once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

#: Kinds of identifiers, in the order of their names at one place.
KINDS = ("email", "ip", "card", "phone")
#: Share of a pattern's identifiers that must be known, and how many at least.
TRUST, SUPPORT = 0.8, 5
#: Turns of weighing patterns and identifiers.
TURNS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++((?:\.[A-Za-z0-9-]+)*+)")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+")
_WORD = re.compile(r"[^\W\d_]+")
#: Characters before and after an identifier in which its neighbouring words lie.
_REACH = 80

_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
_SEEN = pa.list_(
    pa.struct(
        [
            ("kind", pa.int32()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("name", pa.string()),
            ("known", pa.bool_()),
            ("patterns", pa.list_(pa.string())),
        ]
    )
)
_SPAN = "struct<kind:int,start:bigint,end:bigint>"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row: ``kind, start, end, inferred`` of each
    identifier in order, in code points, the end exclusive.

    ``inferred`` is false for those found by form; of one kind they never overlap, and
    an inferred one overlaps none of them.  NULL and empty texts have no spans.  Repeated rows and
    ids are kept as they are.  Texts are read whole, in time proportional to their
    length.  Words are compared in lower case, up to ``_REACH`` characters away."""
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan,
        f"id {kind}, found array<{_SPAN}>, "
        "seen array<struct<kind:int,start:bigint,end:bigint,name:string,known:boolean,patterns:array<string>>>",
    )
    read = read.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    seen = read.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    names = bounded_broadcast(_inferred(seen))
    added = seen.where("NOT known").join(names, ["kind", "name"], "left_semi")
    added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))

    def marked(spans: str, inferred: bool):
        none = F.array().cast(f"array<{_SPAN}>")
        return F.transform(
            F.coalesce(F.col(spans), none),
            lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(inferred).alias("inferred")),
        )

    spans = F.array_sort(F.concat(marked("found", False), marked("added", True)))
    name = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform(
        spans,
        lambda s: F.struct(F.get(name, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["inferred"].alias("inferred")),
    )
    return read.join(bounded_broadcast(added), "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def _inferred(seen: DataFrame) -> DataFrame:
    """``kind, name`` of the unknown identifiers that trusted patterns vouch for."""
    edges = seen.select("kind", "name", "known", F.explode("patterns").alias("pattern"))
    edges = edges.groupBy("kind", "pattern", "name").agg(F.max("known").alias("known")).checkpoint()
    found = edges.sparkSession.createDataFrame([], "kind int, name string, trust double")
    for _ in range(TURNS):
        weighed = edges.join(found, ["kind", "name"], "left")
        trust = F.when(F.col("known"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        patterns = weighed.groupBy("kind", "pattern").agg(
            F.count_if("known").alias("support"), (F.sum(trust) / (F.count(F.lit(1)) + 1)).alias("share")
        )
        patterns = patterns.where((F.col("support") >= SUPPORT) & (F.col("share") >= TRUST)).drop("support")
        vouched = edges.where("NOT known").join(patterns, ["kind", "pattern"])
        doubt = F.exp(F.sum(F.log(1 - F.col("share"))))
        found = vouched.groupBy("kind", "name").agg((1 - doubt).alias("trust")).checkpoint()
    return found.where(F.col("trust") >= TRUST).select("kind", "name")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, seen = [], []
        for text in batch["text"].to_pylist():
            spans = known_identifiers(text or "")
            found.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
            seen.append(_in_context(text, spans) if text else [])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, _FOUND), pa.array(seen, _SEEN)], ["id", "found", "seen"])


def known_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of the identifiers that their form proves, by kind."""
    found = [(0, start, end) for start, end in _emails(text)]
    for chain in _DOTTED.finditer(text):
        if chain.group().count(".") < 3:
            continue
        parts, start = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in four):
                found.append((1, start, end))
            start = end + 1
    for number in _DIGITS.finditer(text):
        if number.end() - number.start() >= 14 and _is_card(number.group()):
            found.append((2, *number.span()))
    for number in _PHONE.finditer(text):
        if 10 <= _digits(number.group()) <= 15:
            found.append((3, *number.span()))
    return found


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain and domain.group(1):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c not in " -"]
    if not 14 <= len(digits) <= 19:
        return False
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def _in_context(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Known identifiers and others of similar form, with their patterns."""
    seen = [_seen(text, kind, start, end, True) for kind, start, end in spans]
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for number in _NUMBER.finditer(text):
        start, end = number.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
            continue
        digits = _digits(number.group())
        if digits <= 19:
            seen.append(_seen(text, 1 if number.group().count(".") == 3 else 2 if digits > 13 else 3, start, end, False))
    return seen


def _seen(text: str, kind: int, start: int, end: int, known: bool) -> dict:
    before = [w.lower() for w in _WORD.findall(text, max(0, start - _REACH), start)[-2:]]
    after = _WORD.search(text, end, end + _REACH)
    patterns = [" ".join(before) + " _"] if len(before) == 2 else []
    if before and after:
        patterns.append(f"{before[-1]} _ {after.group().lower()}")
    name = "".join(c for c in text[start:end].lower() if c.isalnum() or c == "@")
    return {"kind": kind, "start": start, "end": end, "name": name, "known": known, "patterns": patterns}
