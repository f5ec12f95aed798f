"""Search for short license notices, tolerant of small edits.

A notice may be found with as many edits as a twelfth of its characters, and one
at least; in a shorter one the first word must stand unchanged, or "kit license"
would name a license.  Cut
into one piece more than that, at least one piece must stand unchanged, so an
automaton over all pieces finds every place worth a look, and fuzzy regular
expressions verify the edits there."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import texts

#: Phrases that name a license whenever they stand unchanged.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices and names that are also recognised with edits.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
CHARS_PER_EDIT = 12

_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_PLACE = "struct<phrase:string,label:string,first_word:bigint,last_word:bigint,edits:int,score:double>"
_ARROW_PLACE = pa.struct(
    [
        ("phrase", pa.string()),
        ("label", pa.string()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("edits", pa.int32()),
        ("score", pa.float64()),
    ]
)


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, places`` per row of ``docs``.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z folded.  Each place holds the phrase, its label, the numbers
    of its first and last word, the edits it took and a score, 1 for none.  NULL
    and empty texts have no words and no places."""
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_search, f"id {kind}, n_words long, places array<{_PLACE}>").withColumnRenamed("id", id_col)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = [text.translate(_FOLDED).split() for text in texts(batch.column("text"))]
        places = [_places(" " + b" ".join(found).decode() + " ") for found in folded]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(f) for f in folded], pa.int64()), pa.array(places, pa.list_(_ARROW_PLACE))],
            ["id", "n_words", "places"],
        )


def _most_edits(notice: str) -> int:
    return max(1, len(notice) // CHARS_PER_EDIT)


@cache
def _seeds() -> ahocorasick.Automaton:
    """All pieces, each with the notices it belongs to and its place in them."""
    pieces: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        parts = _most_edits(notice) + 1
        cuts = [len(notice) * i // parts for i in range(parts + 1)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((notice, start))
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    return automaton


@cache
def _pattern(notice: str) -> regex.Pattern:
    fixed = notice.index(" ") + 1 if len(notice) < CHARS_PER_EDIT else 0
    edited = rf"(?:{regex.escape(notice[fixed:])}){{e<={_most_edits(notice)}}}"
    return regex.compile(rf"(?b)(?<= ){regex.escape(notice[:fixed])}{edited}(?= )")


def _places(line: str) -> list[dict]:
    found = {}
    for phrase, label in NAMES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            found[(at + 1, phrase)] = (label, 0, at + 1 + len(phrase))
            at = line.find(f" {phrase} ", at + 1)
    tried = set()
    for end, (length, owners) in _seeds().iter(line):
        for notice, offset in owners:
            start = end - length + 1 - offset
            if (notice, start) in tried:
                continue
            tried.add((notice, start))
            room = _most_edits(notice) + 1
            match = _pattern(notice).search(line, max(0, start - room), start + len(notice) + room)
            if match:
                found.setdefault((match.start(), notice), (NOTICES[notice], sum(match.fuzzy_counts), match.end()))
    places, counted, first_word = [], 0, -1
    for (at, phrase), (label, edits, end) in sorted(found.items()):
        first_word += line.count(" ", counted, at)
        counted = at
        places.append(
            {
                "phrase": phrase,
                "label": label,
                "first_word": first_word,
                "last_word": first_word + line.count(" ", at, end),
                "edits": edits,
                "score": 1 - edits / len(phrase),
            }
        )
    return places
