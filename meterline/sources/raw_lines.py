"""Raw monthly CSV files held as lines: ``file_path, line_no, line``.

Line 0 of a file is its header.  Data lines are the later lines that are not
empty once one trailing carriage return is removed.  A file's header is
joined back to its data lines by broadcast; the header table has one row
per file and is checked against a bound before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import files, text
from meterline.operators.broadcast import bounded_broadcast
from meterline.operators.parallel import spread
from meterline.session import checkpoint_root

# Header rows are a few hundred bytes; this bound keeps their broadcast small.
MAX_BROADCAST_FILES = 200_000


def for_feed(lines: DataFrame, feed: str | None, month: str | None = None) -> DataFrame:
    """Lines of one feed's files (and one month), if given.  The containment
    test reaches the Parquet reader; the exact name test follows."""
    if feed is None:
        return lines
    out = lines.where(files.file_name_filter(feed, month)).where(files.file_dataset("file_path") == feed)
    if month is not None:
        out = out.where(files.file_month("file_path") == month)
    return out


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_path, dataset, month, header_line, header``."""
    return lines.where(F.col("line_no") == 0).select(
        "file_path",
        files.file_dataset("file_path").alias("dataset"),
        files.file_month("file_path").alias("month"),
        F.col("line").alias("header_line"),
        text.header_names("line").alias("header"),
    )


def stored_headers(lines: DataFrame) -> DataFrame:
    """:func:`file_headers`, checkpointed for jobs that need them several times."""
    checkpoint_root(lines.sparkSession)
    return file_headers(lines).checkpoint()


def data_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, text``: data lines without their carriage return."""
    return lines.where(text.is_data_line("line_no", "line")).select(
        "file_path", "line_no", text.strip_cr("line").alias("text")
    )


def broadcast_headers(headers: DataFrame) -> DataFrame:
    """The header table, broadcast when its file count is under the bound.
    Files keep landing, so they are counted each time; that reads header
    lines only."""
    return bounded_broadcast(headers, MAX_BROADCAST_FILES)


def parsed_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """``file_path, line_no, dataset, month, header, fields`` per data line.

    ``headers`` may carry extra per-file columns (for example a resolved
    mapping); they are joined onto every data line, and lines of other files
    are left out.  Without ``headers``, lines of a file that has no header yet
    are kept with a NULL header."""
    d = spread(data_lines(lines))
    if headers is not None:
        joined = d.join(broadcast_headers(headers.drop("header_line")), "file_path")
    else:
        names = file_headers(lines).select("file_path", "header")
        joined = d.join(broadcast_headers(names), "file_path", "left").select(
            "file_path",
            "line_no",
            "text",
            files.file_dataset("file_path").alias("dataset"),
            files.file_month("file_path").alias("month"),
            "header",
        )
    return joined.withColumn("fields", text.csv_fields("text")).drop("text")
