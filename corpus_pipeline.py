"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``,
works on all that the step before kept, and returns documents with the same
columns; the last repeats a document as often as the mix takes it.  ``run`` writes
every step's result as Parquet and reads it back, so a lost executor costs one
step at most."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.host_quality import judge_documents
from meterline.llm.mixing import mix_sources
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.repeated_passages import remove_repeated_passages
from meterline.session import checkpoint_root
from meterline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return judge_documents(docs).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; those
    of which nothing is left go."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: every document as often as it is taken, numbered by ``copy``."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
