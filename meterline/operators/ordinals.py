"""Row ordinals within files, computed without putting a file in one task.

Each row's 0-based position among its file's rows in ``order`` order is the
number of rows of earlier blocks plus its rank inside its block, where a
block is ``block_size`` consecutive ``order`` values.  Ranking is a window
over ``(file, block)``, so no window partition exceeds ``block_size`` rows
however large or skewed a file is; block totals are one row per block.  The
ranked rows are already hash-partitioned on ``(file, block)``, so joining the
block offsets on the same keys only moves the small offsets table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20


def row_ordinals(df: DataFrame, file_col: str, order_col: str, out: str = "row",
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))
    counts = blocked.groupBy(file_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        file_col, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    rank = Window.partitionBy(file_col, "_blk").orderBy(order_col)
    ranked = blocked.withColumn("_rank", F.row_number().over(rank) - 1)
    return (
        ranked.join(offsets, [file_col, "_blk"])
        .withColumn(out, (F.col("_before") + F.col("_rank")).cast("long"))
        .drop("_blk", "_before", "_rank")
    )


def ordinals_of(lines: DataFrame, targets: DataFrame, file_col: str, order_col: str, out: str = "row",
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """``file, order, out`` for the ``targets`` rows only: their position
    among all ``lines`` of their files.

    The ranking window runs over the blocks holding a target alone, so locating a
    few bad rows never ranks a whole table.  Only blocks before a file's last target
    are counted: none, and nothing is read for it, where all targets stand in the
    first block of their file.  ``targets`` should be materialized (it is used
    several times)."""
    from meterline.operators.broadcast import bounded_broadcast

    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    t = targets.select(file_col, order_col).distinct().withColumn("_blk", blk)
    blocks = t.select(file_col, "_blk").distinct()
    l = lines.select(file_col, order_col).withColumn("_blk", blk)

    last = bounded_broadcast(blocks.groupBy(file_col).agg(F.max("_blk").alias("_last")))
    end = (blocks.agg(F.max("_blk")).first()[0] or 0) * block_size  # reaches the reader of the lines
    earlier = l.where(F.col(order_col) < end).join(last, file_col).where(F.col("_blk") < F.col("_last"))
    counts = earlier.groupBy(file_col, F.col("_blk").alias("_earlier")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = (
        blocks.join(counts, file_col, "left")
        .groupBy(file_col, "_blk")
        .agg(F.coalesce(F.sum(F.when(F.col("_earlier") < F.col("_blk"), F.col("_n"))), F.lit(0)).alias("_before"))
    )

    rank = Window.partitionBy(file_col, "_blk").orderBy(order_col)
    ranked = l.join(bounded_broadcast(blocks), [file_col, "_blk"], "left_semi").withColumn("_rank", F.row_number().over(rank) - 1)
    return (
        t.join(ranked, [file_col, "_blk", order_col])
        .join(offsets, [file_col, "_blk"])
        .select(file_col, order_col, (F.col("_before") + F.col("_rank")).cast("long").alias(out))
    )
