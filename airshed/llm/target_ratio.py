"""Quality rules: fixed checks, then a log-likelihood ratio against trusted text.

Words and word pairs are hashed into buckets. Their frequencies over the whole
corpus and over trusted documents give each bucket a log ratio; a document's
score is the mean over its words and pairs. Text that looks like the trusted
documents scores around zero or above, junk far below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
BUCKETS = 1 << 14
# Trusted documents that are counted; more do not change the ratios noticeably.
TRUSTED_ROWS = 20_000
# Added to every bucket's count, so that rare words weigh little.
SMOOTHING = 5.0
# Mean log ratio below which a document is dropped.
LEAST_SCORE = -0.1


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE, -1), "")


def _followed(column: str, by: int) -> Column:
    """A hash of each entry of ``column`` with the entry of ``hashes`` that lies ``by`` places further."""
    n = F.greatest(F.size("hashes") - by, F.lit(0))
    return F.zip_with(F.slice(column, 1, n), F.slice("hashes", by + 1, n), lambda a, b: F.xxhash64(a, b))


def _buckets(single: Column, pair: Column) -> tuple[Column, Column]:
    return F.pmod(single, F.lit(BUCKETS)).cast("int"), (F.pmod(pair, F.lit(BUCKETS)) + BUCKETS).cast("int")


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The log ratio of each bucket, from all of ``docs`` (doc_id, text).

    ``trusted`` lists ids of trusted documents; at most TRUSTED_ROWS of them, the
    first by hash, are used. Without any, or without words, every ratio is zero.
    """
    chosen = (
        trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS).withColumn("trusted", F.lit(1))
    )
    hashed = docs.join(F.broadcast(chosen), "doc_id", "left").select(
        "trusted", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")
    )
    single = F.transform("hashes", lambda h: _buckets(h, h)[0])
    pair = F.transform(_followed("hashes", 1), lambda h: _buckets(h, h)[1])
    entries = hashed.select("trusted", F.explode(F.concat(single, pair)).alias("bucket"))
    counts = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("all"), F.count("trusted").alias("good")).collect()
    ratios = [0.0] * (2 * BUCKETS)
    for half in (0, 1):
        rows = [r for r in counts if r["bucket"] // BUCKETS == half]
        total, good = sum(r["all"] for r in rows), sum(r["good"] for r in rows)
        if not good:
            continue
        for r in rows:
            # The bucket's expected trusted count is added to both sides, so that it leaves the ratio alone.
            expected = r["all"] * good / total
            ratios[r["bucket"]] = math.log((r["good"] + SMOOTHING) / (expected + SMOOTHING))
    return ratios


def quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Measures of each row of ``docs`` (doc_id, text) and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that repeat an earlier line), n_repeat_words (words in three-word runs
    that occur twice or more), base_failed (under 50 words, or over half of them
    repeated), score and kept. A null text has no words, so it fails. Equal rows
    get equal results; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    ratios = ",".join(f"{r:.4f}" for r in bucket_ratios(docs, trusted))
    table = F.split(F.lit(ratios), ",").cast("array<double>")  # folded into one constant
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    measured = docs.select(
        "doc_id",
        _words(F.col("text")).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    ).select(
        "doc_id",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    add = lambda column, bucket: F.aggregate(column, F.lit(0.0), lambda s, h: s + F.get(table, bucket(h)))
    entries = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    scored = (
        measured.withColumn("pairs", _followed("hashes", 1))
        .withColumn("runs", _followed("pairs", 2))
        .withColumn(
            "score",
            (add("hashes", lambda h: _buckets(h, h)[0]) + add("pairs", lambda h: _buckets(h, h)[1])) / entries,
        )
    )
    repeated = _with_repeated_words(scored.drop("pairs", "hashes"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return repeated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "score", (~failed & (F.col("score") >= least_score)).alias("kept"),
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words from ``runs``, the hashes of all three-word runs, by sorting them."""
    some = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = lambda x, k: F.get("placed", k)["h"] == x["h"]
    twice = F.transform(
        "placed",
        lambda x, k: F.when((equal(x, k - 1) & (k > 0)) | F.coalesce(equal(x, k + 1), F.lit(False)), x["i"]),
    )
    covered = F.transform("at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - p, F.lit(3))))
    return (
        df.withColumn("placed", F.when(some, placed))
        .withColumn("at", F.sort_array(F.filter(twice, lambda i: i.isNotNull())))
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(covered, F.lit(0), lambda s, x: s + x), F.lit(0)).cast("long"),
        )
        .drop("placed", "at", "runs")
    )
