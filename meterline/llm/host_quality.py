"""Quality rules judged together with the host that a document comes from.

Each document is measured and checked by rules.  The failures of each rule are
counted per host, and a host's failure rate is shrunk towards the corpus rate
with a beta prior fitted to all hosts, so a host with few documents is not
judged on luck.  Where the shrunk rate shows that a host mostly breaks a rule,
its documents must keep that rule's stricter limit; elsewhere the ordinary one
holds.  A document without a trace of a fault is kept whatever its host.

Everything runs as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import words
from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

MIN_WORDS = 50
#: Share of words in repeated three-word windows, in percent.
MAX_REPEATED = 50
SYMBOLS = r"[#*$%&|<>]"
#: A host whose shrunk failure rate of a rule exceeds this is held to the stricter limit.
HOST_RATE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A document fails if ``measure`` exceeds ``limit``; on a host that mostly
    fails, if it exceeds ``strict``."""

    name: str
    measure: str
    limit: float
    strict: float


RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.1, 0.05),
    Rule("long_words", "word_chars / greatest(n_words, 1)", 15, 12),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.5, 0.4),
)


def judge_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail.  Documents without a host form
    a host of their own.  Existing columns with the names of the new ones are
    replaced; equal rows are judged alike."""
    checkpoint_root(docs.sparkSession)
    added = [*MEASURES, "base_failed", "kept"]
    row = F.struct(*[docs[c] for c in docs.columns if c.lower() not in added] or [F.lit(0).alias("none")])
    plain = docs.select(row.alias("row"), docs[host_col].alias("host"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    hosts = _measured(plain).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.expr(r.measure) > r.limit).alias(r.name) for r in RULES]
    )
    strict_hosts = _strict_hosts(hosts.checkpoint()).select(F.col("host").alias("strict_host"), "strict")

    judged = _measured(plain).withColumn("n_repeat_words", _repeated_words(F.col("words"))).join(
        bounded_broadcast(strict_hosts), F.col("host").eqNullSafe(F.col("strict_host")), "left"
    )
    fails = F.lit(False)
    for rule in RULES:
        strict = F.coalesce(F.array_contains("strict", rule.name), F.lit(False))
        fails = fails | (F.expr(rule.measure) > F.when(strict, rule.strict).otherwise(rule.limit))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = judged.withColumn("base_failed", base_failed)
    return judged.select("row.*", *MEASURES, "base_failed", (~F.col("base_failed") & ~fails).alias("kept"))


def _measured(plain: DataFrame) -> DataFrame:
    """The measures that need one look at each word or line."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    found = plain.withColumns({"words": words(F.col("text")), "lines": lines})
    return found.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        }
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, wherever the expression goes."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more.

    A window's hash and position share one long, so sorting the longs brings
    equal windows together; neighbours then compare their words.  A repeated
    window covers three words, or as many as lie before the next one."""
    three = F.lit(3).cast("long")

    def with_words(w: Column) -> Column:
        return _bound(F.length(F.bin(F.size(w).cast("long"))), lambda bits: with_bits(w, bits))

    def with_bits(w: Column, bits: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def packed(i: Column) -> Column:
            hashed = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

        def same(x: Column, y: Column) -> Column:
            equal = x.bitwiseXOR(y) <= mask
            equal = equal & (x.bitwiseXOR(y) >= 0)
            for i in range(3):
                at_x, at_y = (v.bitwiseAND(mask).cast("int") + i for v in (x, y))
                equal = equal & (F.get(w, at_x) == F.get(w, at_y))
            return F.coalesce(equal, F.lit(False))

        def repeats(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))

        def covered(places: Column) -> Column:
            gaps = F.transform(places, lambda p, i: F.least(three, F.coalesce(F.get(places, i + 1) - p, three)))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

        windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), packed))
        return _bound(_bound(windows, repeats), covered)

    return F.when(F.size(found) < 3, F.lit(0).cast("long")).otherwise(_bound(found, with_words))


def _strict_hosts(hosts: DataFrame) -> DataFrame:
    """``host, strict``: the rules that each host mostly fails.

    The prior of a rule has the corpus rate as its mean; its weight in
    documents follows from how much the hosts' rates differ (method of
    moments).  Only one row of sums leaves the cluster."""
    total = hosts.agg(F.sum("n").alias("n"), *[F.sum(r.name).alias(r.name) for r in RULES]).first()
    n = total["n"] or 1
    means = {r.name: (total[r.name] or 0) / n for r in RULES}
    spread = hosts.agg(
        *[F.sum(F.col("n") * F.pow(F.col(r.name) / F.col("n") - means[r.name], 2)).alias(r.name) for r in RULES]
    ).first()
    verdicts = []
    for rule in RULES:
        mean, variance = means[rule.name], (spread[rule.name] or 0) / n
        weight = max(mean * (1 - mean) / variance - 1, 1.0) if variance > 0 else float(n)
        rate = (F.col(rule.name) + mean * weight) / (F.col("n") + weight)
        verdicts.append(F.when(rate > HOST_RATE, F.lit(rule.name)))
    return hosts.select("host", F.array_compact(F.array(*verdicts)).alias("strict")).where(F.size("strict") > 0)
