"""Writing job outputs.

Tables are Parquet, partitioned by the keys a reader prunes on.  A write
followed by a read of the stored table both cuts the lineage and returns
what is actually stored.  Partitioned tables can be rewritten one partition
at a time (dynamic partition overwrite), so redoing a month leaves every
other month as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    fmt: str = "parquet",
    cluster: bool = False,
) -> None:
    """Write ``df`` to ``path``.  ``dynamic`` replaces only the partitions
    present in ``df``.

    A partitioned write is first rebalanced on its partition keys, so each
    output partition gets a few files rather than one per writing task;
    adaptive execution splits a key holding too many rows and merges small
    ones.  ``cluster`` instead hash-partitions on the keys, one file per
    output partition, for small results."""
    if partition_by:
        if cluster:
            df = df.repartition(*partition_by)
        else:
            df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").format(fmt)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_table_like(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back with ``df``'s schema and column order."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    cluster: bool = False,
) -> DataFrame:
    """Write, then return the stored table."""
    write_table(df, path, partition_by, dynamic=dynamic, cluster=cluster)
    return read_table_like(df, path)


def write_json_documents(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """One JSON document per partition key, NULL fields written out."""
    (
        df.repartition(*partition_by)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .partitionBy(*partition_by)
        .json(path)
    )


def write_headed_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Headed CSV files, one folder per partition key value."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_series_json(spark, path: str) -> DataFrame:
    """Series documents (``months``, ``values`` arrays) back as tidy rows:
    one row per month with its value."""
    from pyspark.sql import functions as F

    docs = spark.read.json(path)
    keys = [c for c in docs.columns if c not in ("months", "values")]
    return docs.select(*keys, F.inline(F.arrays_zip("months", "values"))).withColumnRenamed(
        "months", "month"
    ).withColumnRenamed("values", "value")


def write_line_files(lines: DataFrame, folder: str) -> str:
    """Write every ``file_path`` of ``lines`` (``file_path, line_no, line``) as a text
    file at that path below ``folder``, its lines in order.  A file is written by one
    task, line by line."""
    from pyspark.sql import functions as F

    spark = lines.sparkSession
    staging = f"{folder}-parts"
    numbered = lines.select(F.xxhash64("file_path").alias("file"), "line_no", F.col("line").alias("value"))
    ordered = numbered.repartition("file").sortWithinPartitions("file", "line_no").drop("line_no")
    ordered.write.mode("overwrite").partitionBy("file").text(staging, lineSep="\n")
    # Only files are renamed here, one call each; their content stays where it is.
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(spark._jsc.hadoopConfiguration())
    for row in lines.select("file_path", F.xxhash64("file_path").alias("file")).distinct().toLocalIterator():
        target = path(path(folder), row.file_path)
        fs.mkdirs(target.getParent())
        (part,) = fs.globStatus(path(f"{staging}/file={row.file}/part-*"))
        if not fs.rename(part.getPath(), target):
            raise OSError(f"cannot write {target}")
    return folder
