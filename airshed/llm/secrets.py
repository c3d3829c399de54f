"""Secrets in versioned texts, found once per content and rule version.

Every text is a blob named by its SHA-256. A ledger in a folder records which
rule versions have scanned which blobs, and the spans they found. A scan reads
only blobs that some current rule has not seen, then joins the ledger's
findings back to every row that holds the blob.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int>"
# A finding in the ledger names the rule and its version, as the rules in use may change.
FINDING = "struct<start:int,rule:string,end:int>"


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 1),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", 1),
)


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans per blob of ``texts`` (blob, text, ranks of the rules that match).

    A match's place is the running sum of the lengths of matches and gaps up to it.
    """
    of_rule = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("rank"))
    lengths = lambda found: F.transform(found, F.length)
    matches = (
        texts.select("blob", "text", F.explode("ranks").alias("rank"))
        .withColumn("pattern", of_rule([r.pattern for r in rules]))
        .withColumn(
            "found",
            F.arrays_zip(
                lengths(F.split("text", F.col("pattern"), -1)).alias("gap"),
                lengths(F.regexp_extract_all("text", "pattern", F.lit(0))).alias("length"),
                lengths(F.regexp_extract_all("text", "pattern", of_rule([r.group for r in rules]))).alias("tested"),
            ),
        )
        .select("blob", "rank", F.posexplode("found").alias("nth", "at"))
        .where("at.length IS NOT NULL")  # the last gap has no match after it
    )
    end = "sum(at.gap + at.length) OVER (PARTITION BY blob, rank ORDER BY nth)"
    finding = F.struct((F.col("end") - F.col("at.length")).alias("start"), of_rule([r.name for r in rules]).alias("rule"), "end")
    return (
        matches.withColumn("end", F.expr(end).cast("int"))
        .where(F.col("at.tested") >= of_rule([r.least for r in rules]))
        .groupBy("blob")
        .agg(F.collect_list(finding).alias("spans"))
    )


def _read_ledger(spark, ledger: str) -> DataFrame:
    schema = f"blob string, rules array<string>, spans array<{FINDING}>"
    try:
        return spark.read.schema(schema).parquet(f"{ledger}/scans")
    except AnalysisException:  # no scan has been recorded yet
        return spark.createDataFrame([], schema)


def find_secrets(rows: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``rows`` (with a ``text`` column) plus ``blob`` and ``spans``.

    ``spans`` holds struct(start, rank, kind, end) in order: code points from
    0, end exclusive; rank is the rule's place in ``rules``. Matches of one rule
    do not overlap. A null text counts as an empty one and has no spans. Other
    columns pass through; an incoming ``blob`` or ``spans`` is replaced. Only what the
    given versions of ``rules`` have found counts, whatever others the ledger holds.
    ``ledger`` is a folder for the record of scans; it may not exist yet.
    """
    spark = rows.sparkSession
    text = F.coalesce("text", F.lit(""))
    named = rows.drop("blob", "spans").withColumn("blob", F.sha2(text, 256))
    seen = (
        _read_ledger(spark, ledger)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    current = F.array(*[F.lit(r.name) for r in rules])
    unseen = (
        named.select("blob", text.alias("text"))
        .dropDuplicates(["blob"])
        .join(seen, "blob", "left")
        .withColumn("rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    matching = [
        F.when(F.array_contains("rules", r.name) & F.col("text").rlike(r.pattern), F.lit(i)) for i, r in enumerate(rules)
    ]
    # Blobs without a match are recorded as well, or they would be scanned again; only the others keep their text.
    batch = f"{ledger}/matches-{uuid.uuid4().hex[:12]}"
    unseen.select("blob", "rules", "text", F.array_compact(F.array(*matching)).alias("ranks")).select(
        "blob", "rules", "ranks", F.when(F.size("ranks") > 0, F.col("text")).alias("text")
    ).write.parquet(batch)
    done = spark.read.parquet(batch)
    spans = _scan(done.where("text IS NOT NULL"), rules)
    done.join(spans, "blob", "left").select("blob", "rules", "spans").write.mode("append").parquet(f"{ledger}/scans")
    kinds, rank = F.array(*[F.lit(r.kind) for r in rules]), lambda s: F.array_position(current, s["rule"]).cast("int") - 1
    span = lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), F.get(kinds, rank(s)).alias("kind"), s["end"].alias("end"))
    of_current = F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(current, s["rule"]))
    findings = (
        _read_ledger(spark, ledger)
        .where("spans IS NOT NULL")
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.transform(of_current, span))).alias("spans"))
    )
    return named.join(findings, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    )


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
