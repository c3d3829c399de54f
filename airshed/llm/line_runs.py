"""Lines repeated across documents, tracked in levelled sorted runs of line hashes.

Each batch of documents adds one run: a row per distinct line with the number of
documents that hold it and the largest doc_id among them. Before it is written,
the batch is anti-joined with the stored runs, which drops what cannot change a
line's outcome any more. When a level has FAN_OUT runs, they are merged into one
run of the next level, so a line is rewritten once per level.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_OUT = 4
SPACES = " \t\n\x0b\x0c\r"
KEY = ["hash_a", "hash_b"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case, other letters as they are."""
    bare = F.trim(line, F.lit(SPACES))
    # lower() is much faster than translate() and the same for ASCII text.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _UPPER.lower())
    )


def line_entries(docs: DataFrame, least_chars: int) -> DataFrame:
    """Each line of at least ``least_chars`` key characters: id, text_hash, place and a 128-bit hash."""
    key = line_key(F.col("line"))
    return (
        docs.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .select("id", "text_hash", "place", key.alias("key"))
        .where(F.length("key") >= least_chars)
        .select(
            "id", "text_hash", "place",
            F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"),
        )
    )


class LineRuns:
    """The stored runs of a folder, listed level by level in the newest version of its manifest."""

    def __init__(self, spark: SparkSession, folder: str, least_docs: int = 3):
        self.spark, self.folder, self.least_docs = spark, folder, least_docs
        self.version, self.levels = 0, []

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{n}" for n in names])

    def _write(self, rows: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex[:12]}"
        rows.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(f"{self.folder}/{name}")
        return name

    @classmethod
    def open(cls, spark: SparkSession, folder: str, least_docs: int = 3) -> LineRuns:
        """The runs that earlier sessions stored in ``folder``."""
        runs = cls(spark, folder, least_docs)
        rows = spark.read.parquet(f"{folder}/manifest").collect()  # one row per run and version
        runs.version = max(r["version"] for r in rows)
        newest = [r for r in rows if r["version"] == runs.version]
        runs.levels = [
            [r["run"] for r in newest if r["level"] == i] for i in range(1 + max(r["level"] for r in newest))
        ]
        return runs

    def merged(self) -> DataFrame | None:
        """One row per line over all runs: hash_a, hash_b, docs, holder; None before the first batch."""
        names = [n for level in self.levels for n in level]
        return _merge(self._read(names)) if names else None

    def add(self, entries: DataFrame) -> None:
        """Adds a batch's line entries. Batches must not share documents."""
        run = (
            entries.select("id", *KEY).distinct()
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("holder"))
        )
        if (stored := self.merged()) is not None:
            # A line with enough documents and a larger holder stays as it is.
            settled = stored.where(F.col("docs") >= self.least_docs).select(*KEY, F.col("holder").alias("_holder"))
            same = [run[k] == settled[k] for k in KEY] + [run["holder"] <= settled["_holder"]]
            run = run.join(settled, same, "left_anti")
        self.levels = self.levels or [[]]
        self.levels[0].append(self._write(run))
        for i in range(len(self.levels)):
            if len(self.levels[i]) >= FAN_OUT:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._write(_merge(self._read(self.levels[i]))))
                self.levels[i] = []
        self.version += 1
        listed = [(self.version, i, n) for i, level in enumerate(self.levels) for n in level]
        self.spark.createDataFrame(listed, "version int, level int, run string").coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.folder}/manifest")


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("holder").alias("holder"))


def drop_repeated_lines(
    docs: DataFrame, folder: str, least_docs: int = 3, least_chars: int = 20, batches: int = 4
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus n_lines and n_dropped.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line of at least ``least_chars`` characters found in at least
    ``least_docs`` documents stays only in the document with the largest doc_id.
    n_lines counts lines before dropping; a null or empty text is one empty line
    and stays as it is. Rows that share a doc_id count as one document; rows
    without one count together as a document with the smallest id. Other columns
    pass through; incoming n_lines and n_dropped are replaced.

    ``folder`` must be new; it keeps the line hashes and the runs.
    """
    spark = docs.sparkSession
    named = docs.drop("n_lines", "n_dropped").withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "_hash": F.xxhash64("text")}
    )
    line_entries(
        named.select(F.col("_id").alias("id"), F.col("_hash").alias("text_hash"), "text"), least_chars
    ).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    runs = LineRuns(spark, f"{folder}/runs", least_docs)
    # Largest ids first: their lines settle early, and later batches leave them out.
    parts = [i / batches for i in range(1, batches)]
    cuts = entries.approxQuantile("id", parts, 0.01) if parts else []
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        part = entries if low is None else entries.where(F.col("id") >= low)
        runs.add(part if high is None else part.where(F.col("id") < high))
    repeated = runs.merged().where(F.col("docs") >= least_docs).select(*KEY, "holder")
    dropped = (
        entries.join(repeated, KEY)
        .where("id != holder")
        .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("place").alias("_dropped"))
    )
    lines = F.split("text", "\n", -1)
    found = named.join(dropped, ["_id", "_hash"], "left").withColumn("_lines", F.when(F.col("_dropped").isNotNull(), lines))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    kept = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    return found.withColumns(
        {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(1)).cast("long"),
            "n_dropped": F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"),
            "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept),
        }
    ).drop("_id", "_hash", "_dropped", "_lines")
