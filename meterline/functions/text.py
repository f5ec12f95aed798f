"""Text handling for raw CSV lines: carriage returns, header names, fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field, introduced by a comma (a comma is put in front of the line):
# either a double-quoted run in which "" stands for one quote and commas are
# kept, or plain text up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'
_QUOTED = r'^"([\s\S]*)"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def header_names(line: Column | str) -> Column:
    """Header line -> names: split on commas, each name trimmed of spaces,
    double quotes and carriage returns at both ends, then lower-cased.
    Order and repeated names are kept."""
    return F.transform(F.split(_col(line), ","), lambda n: F.lower(F.btrim(n, F.lit(' "\r'))))


def raw_header_names(line: Column | str) -> Column:
    """Header line without its carriage return, split on commas, untouched."""
    return F.split(strip_cr(line), ",")


def csv_fields(line: Column | str) -> Column:
    """A data line (carriage return already removed) parsed as CSV.

    Quoted fields lose their enclosing quotes and have doubled quotes
    collapsed; other fields are kept exactly as written, spaces included.
    Empty fields are empty strings.  Lines without a double quote, nearly
    all of them, are a plain split; only quoted lines take the field
    pattern."""
    s = _col(line)
    return F.when(s.contains('"'), _quoted_csv_fields(s)).otherwise(F.split(s, ",", -1))


def _quoted_csv_fields(s: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), s), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def csv_record(values: Sequence[Column]) -> Column:
    """Values as one CSV line: NULL is an empty field, and a text that is empty
    or holds a comma, a quote or a line break is quoted, so that it reads back."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *[written(v) for v in values])


def is_data_line(line_no: Column | str, line: Column | str) -> Column:
    """Data lines: every line after the header that is not empty once one
    trailing carriage return is removed."""
    return (_col(line_no) > 0) & (strip_cr(line) != "")
