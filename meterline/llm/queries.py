"""Jobs over the document and page tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.cross_entropy import cross_entropy_difference
from meterline.llm.decontamination import benchmark_overlaps
from meterline.llm.host_quality import MEASURES, judge_documents
from meterline.llm.lexical_search import top_documents
from meterline.llm.license_notices import NAMES, find_notices
from meterline.llm.merkle_manifest import build_manifest, folded_root, membership_proofs, proof_digest, record_digest
from meterline.llm.mixing import mix_sources
from meterline.llm.near_duplicates import near_duplicate_classes
from meterline.llm.passage_classifier import score_documents
from meterline.llm.personal_data import KINDS, find_personal_data
from meterline.llm.repeated_passages import remove_repeated_passages
from meterline.llm.site_templates import extract_main_text
from meterline.llm.url_filter import Rule, judge_urls
from meterline.llm.words import words
from meterline.sources.tables import read_table

URL_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or a long stretch of one."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document under the rules of its host."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(texts).select("doc_id", "n_words", "n_removed", kept)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles the good documents than the corpus."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted quality of every document; a third is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_documents(read_table(spark, data_dir, "documents"), known, "quality")
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    found = find_notices(read_table(spark, data_dir, "documents"))
    named = F.filter("places", lambda p: (p["edits"] == 0) & p["phrase"].isin(*NAMES))

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    first = F.transform(named, lambda p: p["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document in the corpus's manifest, and whether a
    received copy still fits: half of the copies have lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaf = record_digest(*fields)
    altered = F.crc32(docs["doc_id"].cast("string")) % 2 == 0
    received = F.when(altered, record_digest(*fields[:-1], F.translate("text", "\n", ""))).otherwise(leaf)
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), received.alias("received"))
    proofs = membership_proofs(build_manifest(rows, "source", "doc_id", "leaf"))
    folded = proofs.withColumn("folded_root", folded_root(F.col("row.received"), F.col("proof")))
    return folded.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word for word."""
    best = top_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return best.select(F.col("query").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    formed = F.filter("spans", lambda s: ~s["inferred"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(formed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(places(formed), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
