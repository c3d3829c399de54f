"""Corpus jobs over a folder of tables: documents, labels, benchmark and pages.

Each takes (spark, folder), reads ``<folder>/<table>.parquet`` whole and returns
one row per input row unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    decontaminate,
    language,
    line_runs,
    main_text,
    mixing,
    near_duplicates,
    phrases,
    pitman_yor,
    quality_model,
    ranked_search,
    repeats,
    secrets,
    target_ratio,
)
from airshed.session import run_folder
from airshed.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets per document.

    n_assign, n_access and n_hex count assigned passwords and tokens, access keys
    and long hex strings; base_sha256 digests these spans; spans lists all.
    """
    base = ["assign", "access", "hex"]
    found = secrets.find_secrets(_table(spark, folder, "documents"), run_folder(spark, "secrets"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(secrets.joined_spans(of(*base)), 256).alias("base_sha256"),
        secrets.joined_spans(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict per document; documents labelled good are the trusted text."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return target_ratio.quality_rules(_table(spark, folder, "documents"), trusted)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of the kept text per document."""
    kept = line_runs.drop_repeated_lines(_table(spark, folder, "documents"), run_folder(spark, "lines"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=80)


def _remainder(divisor: int):
    """The document's fold: a checksum of its id, which splits documents the same way everywhere."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language per document; one fold in four is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items found per document, with a digest of the item ids."""
    found = decontaminate.find_benchmark_text(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_places").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_places") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too; no row for the others."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score per document; one fold in three is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = quality_model.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_weight(place: int) -> int:
    """Every first source weighs 3, every second 1, every third 2."""
    return (3, 1, 2)[place % 3]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all sizes takes, counted in the written mix."""
    mix = run_folder(spark, "mix")
    planned = mixing.plan_mix(_table(spark, folder, "documents").withColumn("size", mixing.word_count()), source_weight)
    mixing.mix(planned.select("doc_id", "text", "size", "shards")).write.option("compression", "zstd").parquet(mix)
    taken = spark.read.parquet(mix).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return planned.select("doc_id", "size", "source_size", "target").join(taken, "doc_id", "left").fillna(0, "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page and its length in characters."""
    pages = _table(spark, folder, "pages")
    trees = main_text.fit_layouts(main_text.sample_sentences(pages))
    found = main_text.extract_main_text(pages.select("page_id", "url", "html"), trees)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a language model; one fold in seven is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    return pitman_yor.score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out")).drop("text")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, searched among all."""
    return ranked_search.search_ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
