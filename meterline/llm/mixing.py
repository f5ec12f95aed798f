"""Mixing sources to target weights by systematic sampling.

Every source has a target in words.  Its documents are laid out on a line,
each taking up its expected number of copies (target / source size); one offset
per source shifts the line, and a document is taken once for every whole
number its stretch crosses.  The documents lie in order of size, so any
stretch of the line holds its share of long and short ones and the words taken
come near the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.words import word_count
from meterline.session import checkpoint_root

#: Documents of one source that are put in order by one task.
STRETCH = 100_000
MAX_COPIES = 2


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source, source_size, weight`` with the weights dealt in turn to the
    sources in order of name, NULL last.  Works on one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sizes.withColumn("weight", dealt)


def source_targets(weighted: DataFrame, share: float, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target``: ``share`` of all words dealt out by weight, no source
    above ``max_copies`` times its size, what is left over dealt out again.

    Sources fill up in order of size / weight.  With ``low`` the sources that
    fill up before a given one, it stays below its limit if its share of what
    they leave does; the first level found so is everyone's.  Works on one row
    per source."""
    limit = F.col("source_size") * float(max_copies)
    order = Window.orderBy((limit / F.col("weight")), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    total = F.sum("source_size").over(everywhere) * share
    left = total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    below = F.when(level < limit / F.col("weight"), F.row_number().over(order))
    levels = weighted.withColumns({"level": level, "below": below})
    reached = F.min_by("level", "below").over(everywhere)
    return levels.withColumn("target", F.least(limit, F.coalesce(reached * F.col("weight"), limit))).drop("level", "below")


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = (5, 2, 1),
    seed: int = 7,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and
    ``copies``, how often the mix takes the document.

    Documents without words have size 0 and take part like others; a source
    without any words has target 0 and gives none.  NULL is a source of its
    own.  Equal rows are laid out one after the other, so their copies differ
    by one at most.  Reruns agree.  Existing columns with the names of the new
    ones are replaced."""
    checkpoint_root(docs.sparkSession)
    added = ("size", "source_size", "target", "copies")
    row = F.struct(*[docs[c] for c in docs.columns if c.lower() not in added] or [F.lit(0).alias("none")])
    sized = docs.select(
        row.alias("row"), docs[source_col].alias("source"), docs[id_col].alias("id"), word_count(docs[text_col]).alias("size")
    )
    # Stretches of the line: size classes a tenth wide, cut further by hash where they are long.
    size_class = F.floor(F.log(1.1, F.greatest("size", F.lit(1))))
    part = F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(1 << 20))
    sized = sized.withColumns({"size_class": size_class, "part": part})
    classes = (
        sized.groupBy("source", "size_class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")).checkpoint()
    )
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, weights), share)

    widest = classes.agg(F.max("n")).first()[0] or 0
    cuts = max(1, -(-widest // STRETCH))
    sized = sized.withColumn("part", F.floor(F.col("part") * cuts / (1 << 20)))
    keys = ["source", "size_class", "part"]
    stretches = sized.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("before", F.coalesce(F.sum("n").over(line), F.lit(0)))
    news = stretches.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    news = news.select(*[F.col(k).alias(f"{k}_") for k in keys], "before", "source_size", "target")

    placed = sized.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("size", "id")))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("before") + F.col("place")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = _whole(end * expected + offset) - _whole((end - 1) * expected + offset)
    return placed.join(news, same).select(
        "row.*", "size", "source_size", "target", F.least(copies, F.ceil(expected)).alias("copies")
    )


def _whole(x: Column) -> Column:
    return F.floor(x).cast("long")
