"""Mixing sources to target weights, in shards of equal composition.

How often each document is taken follows from its source's target: all documents
a whole number of times, and some once more. These are chosen in permuted blocks,
longest documents first, and what one length class misses or exceeds is made up by
the next, so that the sum comes close to the target. The copies are then dealt out
to shards: a splitting tree halves the shards again and again and draws each
half's blocks per source from a multivariate hypergeometric distribution, so every
shard gets exactly its number of blocks and none is used twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Permuted blocks per source and length class, from which extra copies are chosen.
CHOICE_BLOCKS = 4096
LENGTH_CLASSES = 40
# Blocks that each shard receives from all sources together, and its size: about 100 MB of text.
SHARD_BLOCKS = 64
SHARD_WORDS = 1 << 24
WHITE_SPACE_WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str = "text"):
    """Words of a text column; none for a null."""
    return F.coalesce(F.regexp_count(column, F.lit(WHITE_SPACE_WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: list[float], weights: list[float], total: float, repeats: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``repeats`` times its size; the excess is shared again."""
    targets, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        rest = total - sum(targets[i] for i in full)
        share = rest / sum(w for i, w in enumerate(weights) if i not in full)
        above = {i for i in range(len(sizes)) if i not in full and share * weights[i] > repeats * sizes[i]}
        for i in range(len(sizes)):
            if i not in full:
                targets[i] = repeats * sizes[i] if i in above else share * weights[i]
        if not above:
            break
        full |= above
    return targets


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard and source: rows add up to equal shares, columns to the quotas."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * half / shards), method="marginals")
    return np.vstack([split_blocks(drawn, half, rng), split_blocks(quotas - drawn, shards - half, rng)])


def _choose_blocks(rows: pd.DataFrame) -> list[int]:
    """Per length class, how many blocks to take once more; ``rows`` is one source's blocks."""
    size, target = rows["size"].sum(), rows["target"].iloc[0]
    share = target / size % 1 if size else 0.0
    cuts, owed = [0] * LENGTH_CLASSES, 0.0
    for length, blocks in sorted(rows.groupby("length"), reverse=True):
        blocks = blocks.sort_values("block")
        wanted = share * blocks["size"].sum() + owed
        sums = np.concatenate([[0], blocks["size"].cumsum()])
        nearest = int(np.abs(sums - wanted).argmin()) if share else 0
        cuts[length] = int(blocks["block"].iloc[nearest - 1]) + 1 if nearest else 0
        owed = wanted - sums[nearest]
    return cuts


def plan_mix(
    docs: DataFrame,
    weight_of: Callable[[int], float],
    share: float = 1.5,
    repeats: int = 2,
    shards: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """``docs`` (doc_id, source, size) plus source_size, target and ``shards``.

    ``weight_of(i)`` weighs the i-th source by code point; null is a source of its
    own and comes last. The mix holds ``share`` times all sizes, and no source more
    than ``repeats`` times its own. ``shards`` has the shard of each copy of the
    document, so its length is how often the document is taken; there is one shard for
    every SHARD_WORDS of the mix unless their number is given. Rows with the same
    doc_id are taken together; documents without words are never worth a copy but
    may be taken. The result is the same on every run. Other columns pass through;
    incoming columns with the new names are replaced.

    One row per source is handled on the driver, as the weights name each source.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "shards")
    at = F.xxhash64("doc_id", F.lit(seed))
    length = F.least(F.floor(F.log2(F.col("size") + 1)), F.lit(LENGTH_CLASSES - 1)).cast("int")
    block = F.pmod(at, F.lit(CHOICE_BLOCKS)).cast("int")
    blocks = docs.groupBy("source", length.alias("length"), block.alias("block")).agg(F.sum("size").alias("size"))
    totals = {r["source"]: r["size"] for r in blocks.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    if not sources:
        return docs.withColumns(
            {"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "shards": F.array().cast("array<int>")}
        )
    sizes = [float(totals[s]) for s in sources]
    targets = target_sizes(sizes, [weight_of(i) for i in range(len(sources))], share * sum(sizes), repeats)

    shards = shards or int(sum(targets) // SHARD_WORDS) + 1

    known = spark.createDataFrame(
        [(s, int(z), t) for s, z, t in zip(sources, sizes, targets)], "source string, source_size long, target double"
    )

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"source": [key[0] if isinstance(key[0], str) else None], "cuts": [_choose_blocks(rows)]})

    chosen = (
        blocks.join(F.broadcast(known), blocks["source"].eqNullSafe(known["source"]))
        .select(blocks["source"], "length", "block", "size", "target")
        .groupBy("source").applyInPandas(choose, "source string, cuts array<int>")
        .collect()
    )
    cuts = {r["source"]: r["cuts"] for r in chosen}
    quotas = np.maximum(np.ceil(np.array(targets) / max(sum(targets), 1) * shards * SHARD_BLOCKS), 1).astype(np.int64)
    dealt = split_blocks(quotas, shards, np.random.default_rng(seed))
    plan = spark.createDataFrame(
        [
            (s, int(z), t, cuts[s], int(t // z) if z else 0, np.repeat(np.arange(shards), dealt[:, i]).tolist())
            for i, (s, z, t) in enumerate(zip(sources, sizes, targets))
        ],
        "_source string, source_size long, target double, _cuts array<int>, _whole int, _shard_of array<int>",
    )
    copies = F.col("_whole") + (block < F.get("_cuts", length)).cast("int")
    shard = lambda i: F.get("_shard_of", F.pmod(F.xxhash64("doc_id", i, F.lit(seed)), F.size("_shard_of")).cast("int"))
    taken = F.when(copies > 0, F.transform(F.sequence(F.lit(1), copies), shard)).otherwise(F.array().cast("array<int>"))
    return (
        docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("shards", taken)
        .drop("_source", "_cuts", "_whole", "_shard_of")
    )


def mix(planned: DataFrame, seed: int = 7) -> DataFrame:
    """One row per copy in ``planned``, with its shard; a shard's rows lie together in random order."""
    order = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    copies = planned.drop("copy", "shard").select("*", F.posexplode("shards").alias("copy", "shard")).drop("shards")
    return copies.repartition("shard").sortWithinPartitions("shard", order).drop("copy")
