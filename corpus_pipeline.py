"""Prepares a training corpus: from raw documents to a weighted, deduplicated mix.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``docs``; the last one returns the mix. ``run`` writes every stage's
result to the shared folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontaminate, jobs, language, line_runs, mixing, near_duplicates
from airshed.session import run_folder
from airshed.sources.tables import table_path


def _held(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, with all but the text held aside, where no operator replaces them."""
    return docs.select(*names, F.struct(*[c for c in docs.columns if c != "text"]).alias("_held"))


def _released(found: DataFrame, columns: list[str]) -> DataFrame:
    """The text of ``found`` and the columns held aside, as they were."""
    return found.select(*[F.col("text") if c == "text" else F.col("_held")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those unlike any language that the corpus labels.

    Null and empty texts have no letters. Repeated rows all stay or all go.
    """
    found = language.identify_languages(_held(docs, "text"), language.fit_languages(docs))
    return _released(found.where("accepted"), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that three or more documents share out of all but one; keeps every document.

    Null and empty texts stay as they are; rows that share a doc_id count as one
    document. ``n_chars`` follows the new text.
    """
    kept = line_runs.drop_repeated_lines(_held(docs, "doc_id", "text"), run_folder(spark, "lines"))
    found = _released(kept, docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one of the rows that share doc_id and text.

    Null and empty texts resemble nothing and stay, as do rows without a doc_id.
    """
    groups = near_duplicates.near_duplicates(docs)
    surplus = groups.where("NOT kept").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti")
    # Only rows with a repeated doc_id are shuffled.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a shorter item whole.

    Null and empty texts hold none and stay, as do repeated rows.
    """
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontaminate.find_benchmark_text(_held(docs, "text"), benchmark)
    return _released(found.where(F.size("hit_places") == 0), docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies of the documents, mixed to the sources' target weights, with the ``shard`` of each.

    Texts without words have no weight and may be taken or not; a null source is one
    of its own. An incoming ``shard`` is replaced.
    """
    sized = _held(docs, "doc_id", "source", "text").withColumn("size", mixing.word_count())
    mixed = mixing.mix(mixing.plan_mix(sized, jobs.source_weight))
    columns = [c for c in docs.columns if c != "shard"]
    return mixed.select(*[F.col("text") if c == "text" else F.col("_held")[c].alias(c) for c in columns], "shard")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of ``<folder>/documents.parquet``."""
    work = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
