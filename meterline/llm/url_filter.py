"""Allowing and blocking pages by their URL.

Written rules decide the URLs they fit.  The others are judged by
gradient-boosted trees on lexical features, trained on the URLs that the rules
have labelled.  Rules choose what they label, so the trees must not learn to tell
the rules apart: allowed and blocked URLs weigh alike, and a suffix counts as
blocked by what rules say of single hosts in it, the URL's own rule left out.  A rule
for some paths says nothing about the suffix, and one for a whole suffix leaves no URL
of it undecided.  Features and scoring are Spark
expressions and Spark ML."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.broadcast import bounded_broadcast

#: URLs that the trees are fitted to, chosen by a hash of the URL.
TRAINING_URLS = 20_000
TREES, DEPTH = 10, 4
#: How many URLs' worth of the neutral rate, one half, goes into a suffix's rate.
PRIOR = 10
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "parameters", "entropy",
    "has_fragment", "host_digits", "path_digits", "longest_label", "longest_segment", "suffix_blocked",
)


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path; the rule fits the host and
    all its subdomains."""

    prefix: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _fitting(rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        host, slash, path = rule.prefix.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _lexical(parts: DataFrame) -> DataFrame:
    """Features of each URL's spelling."""
    text = F.coalesce("url", F.lit(""))
    length = F.greatest(F.char_length(text), F.lit(1))
    # Without the suffix, as its letters alone would tell .com from .net.
    spelled = F.concat(F.regexp_replace("host", r"[^.]*\z", ""), "path")
    size = F.greatest(F.char_length(spelled), F.lit(1))
    letters = F.array_distinct(F.split(spelled, ""))
    shares = F.transform(letters, lambda c: (F.char_length(spelled) - F.char_length(F.replace(spelled, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0))

    def count(column: Column, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern)).cast("double")

    def longest(column: Column, separator: str) -> Column:
        pieces = F.split(column, re.escape(separator))
        return F.array_max(F.transform(pieces, F.char_length)).cast("double")

    return parts.withColumns(
        {
            "url_length": F.char_length(text).cast("double"),
            "host_length": F.char_length("host").cast("double"),
            "path_length": F.char_length("path").cast("double"),
            "depth": count(F.col("path"), "/[^/]"),
            "labels": count(F.col("host"), r"[^.]+"),
            "digits": count(text, "[0-9]") / length,
            "hyphens": count(F.col("host"), "-"),
            "parameters": count(text, "[?&][^=&#]+="),
            "entropy": entropy,
            "has_fragment": count(text, "#"),
            "host_digits": count(F.col("host"), "[0-9]"),
            "path_digits": count(F.col("path"), "[0-9]"),
            "longest_label": longest(F.col("host"), "."),
            "longest_segment": longest(F.col("path"), "/"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, blocked``: the rule that fits, or
    NULL, and ``allow`` or ``block``; ``blocked`` is the trees' probability.

    NULL URLs and those without ``://`` have an empty host, fit no rule and are
    judged by the trees like others.  Where the rules label URLs of one kind
    only, the rest get that verdict; where they label none, ``allow``."""
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumns({"rule": _fitting(rules, "prefix"), "ruled": _fitting(rules, "verdict")})

    label = F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)
    labelled = parts.where("ruled IS NOT NULL").withColumn("label", label)
    totals = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked")).first()
    n, blocked = totals["n"], totals["blocked"] or 0.0
    if blocked in (0.0, float(n)):
        scored = parts.withColumn("blocked", F.lit(1.0 if n and blocked else 0.0))
        return _verdicts(scored, id_col)

    # One row per suffix and rule: few, and the suffixes' size is checked before it is broadcast.
    suffix = F.substring_index("host", ".", -1)
    whole_hosts = labelled.where(F.regexp_like("rule", F.lit(r"^[^/]+\.[^/]+/?$")))
    by_rule = whole_hosts.groupBy(suffix.alias("known_suffix"), "rule").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked")
    )
    suffixes = by_rule.groupBy("known_suffix").agg(F.collect_list(F.struct("rule", "n", "blocked")).alias("told"))

    def described(urls: DataFrame) -> DataFrame:
        joined = _lexical(urls).join(bounded_broadcast(suffixes), F.col("suffix") == F.col("known_suffix"), "left")
        others = F.filter("told", lambda t: ~t["rule"].eqNullSafe(F.col("rule")))
        seen = F.aggregate(others, F.lit(0.0), lambda total, t: total + t["n"])
        against = F.aggregate(others, F.lit(0.0), lambda total, t: total + t["blocked"])
        rate = F.coalesce((against + PRIOR / 2) / (seen + PRIOR), F.lit(0.5))
        full = joined.withColumn("suffix_blocked", rate)
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(full)

    sample = labelled.orderBy(F.xxhash64("url"), "id").limit(TRAINING_URLS)
    weight = F.when(F.col("label") == 1, n / (2 * blocked)).otherwise(n / (2 * (n - blocked)))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3, maxMemoryInMB=64, weightCol="weight")
    model = trees.fit(described(sample).select("features", "label", weight.alias("weight")))
    scored = model.transform(described(parts)).withColumn("blocked", vector_to_array("probability")[1])
    return _verdicts(scored, id_col)


def _verdicts(scored: DataFrame, id_col: str) -> DataFrame:
    judged = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "blocked"
    )
