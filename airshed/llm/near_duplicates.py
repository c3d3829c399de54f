"""Near-duplicate documents by one-permutation MinHash with optimal densification.

A document's set holds the hashes of its distinct word shingles. One hash
function splits the set into bins and keeps each bin's smallest value; an
empty bin borrows from a bin that a fixed random sequence picks for it. Bands
of bins put similar sets into common buckets. First each set is compared with one
hub, the one with the fullest buckets: an original shares more of them than its
copies do, so large groups are linked by few comparisons. Buckets that still hold
sets of several groups are then compared fully, so that every two sets with a
common bucket are either in one group already or compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.words import mix, runs_of, word_hashes
from airshed.operators.components import connected_components
from airshed.session import run_folder

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
# Bins that an empty bin tries in turn.
_PICKS = (mix(np.arange(512 * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.intp).reshape(512, BINS)
# Size of the filter that keeps texts without candidates out of the shuffle: 8 MB in all.
FILTER_BITS = 1 << 26
# Documents compared with one copy of a hub's text.
STAR_CHUNK = 256
# Shingles of the sets of a bucket that are compared at a time, and what each set counts on top of its own.
CELL_SHINGLES, SET_SHINGLES = 1 << 19, 1 << 9
# Shingles counted by one matrix product.
PRODUCT_SHINGLES = 1 << 11


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    return np.unique(runs_of(words, min(size, len(words)))) if len(words) else words


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of each bin of a non-empty sorted set, empty bins filled from others."""
    bins = (values >> np.uint64(64 - 7)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[first]], filled[bins[first]] = values[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        hit = filled[_PICKS[:, empty]]
        source = _PICKS[hit.argmax(axis=0), empty]
        missed = ~hit.any(axis=0)
        source[missed] = bins[first[0]]
        out[empty] = out[source]
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """One bucket number per band of the signature."""
    rows = mix(signature(values).reshape(BANDS, ROWS) + np.arange(BANDS, dtype=np.uint64)[:, None])
    out = rows[:, 0].copy()
    for i in range(1, ROWS):
        out = mix(out * np.uint64(3) + rows[:, i])
    return out.view(np.int64)


def _print_batches(size: int):
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_a": [int(mix(s).sum().view(np.int64)) if len(s) else 0 for s in sets],
                    "set_b": [int(mix(~s).sum().view(np.int64)) if len(s) else 0 for s in sets],
                    "buckets": [bands(s) if len(s) else None for s in sets],
                }
            )

    return prints


def _confirm_batches(size: int, percent: int):
    """Compares each text with its hub's; the hub comes first in each star."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        star, hubs = None, []
        for batch in batches:
            found = []
            for hub, chunk, member, text in zip(batch["hub"], batch["chunk"], batch["member"], batch["text"]):
                if star != (hub, chunk):
                    star, hubs = (hub, chunk), []
                own = shingle_set(text, size)
                if member == hub:
                    hubs.append(own)
                    continue
                for other in hubs:
                    common = _common(own, other)
                    if 100 * common >= percent * (len(own) + len(other) - common):
                        found.append((member, hub))
                        break
            yield pd.DataFrame(found, columns=["member", "hub"]).astype("int64")

    return confirm


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate((a, b))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar enough to which; common values are counted by matrix products."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.diag(sizes)
        common[0, 1] = common[1, 0] = _common(*sets)
    else:
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, row = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
        again = np.concatenate([[False], values[1:] == values[:-1]])
        shared = again | np.append(again[1:], False)
        row, column = row[shared], np.cumsum(~again[shared]) - 1
        common = np.zeros((len(sets), len(sets)))
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, PRODUCT_SHINGLES):
            low, high = np.searchsorted(column, [start, start + PRODUCT_SHINGLES])
            held = np.zeros((len(sets), int(column[high - 1]) - start + 1), np.float32)
            held[row[low:high], column[low:high] - start] = 1
            common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _links_within(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """One link from each set to the first one of its group."""
    near, links = similar_sets(sets, percent), []
    left = np.ones(len(sets), bool)
    for first in range(len(sets)):
        todo = [first] if left[first] else []
        left[first] = False
        while todo:
            reached = np.flatnonzero(near[todo.pop()] & left)
            left[reached] = False
            links += [(ids[i], ids[first]) for i in reached]
            todo += reached.tolist()
    return links


def _cell_batches(size: int, percent: int):
    """Compares all texts of each cell with each other; a cell's rows follow each other."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, ids, sets = None, [], []
        for batch in batches:
            found = []
            for *at, doc_id, text in batch[["bucket", "one", "two", "doc_id", "text"]].itertuples(index=False):
                if at != cell:
                    found += _links_within(ids, sets, percent) if len(sets) > 1 else []
                    cell, ids, sets = at, [], []
                own = shingle_set(text, size)
                if len(own):
                    ids.append(doc_id)
                    sets.append(own)
            yield pd.DataFrame(found, columns=["member", "hub"]).astype("int64")
        if len(sets) > 1:
            yield pd.DataFrame(_links_within(ids, sets, percent), columns=["member", "hub"]).astype("int64")

    return compare


def _shared_entries(sets: DataFrame) -> DataFrame:
    """One row per set and bucket that holds other sets too."""
    entries = sets.select(F.explode("buckets").alias("bucket"), "doc_id", "n_shingles")
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return entries.join(shared, "bucket")


def _with_fullness(entries: DataFrame) -> DataFrame:
    """Adds how full a set's buckets are; a whole number, so that equal runs pick equal hubs."""
    fullness = entries.groupBy("doc_id").agg(F.sum((16 * F.log2("n")).cast("long")).alias("fullness"))
    return entries.join(fullness, "doc_id")


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (member, hub) that share a bucket: each set with the fullest of its buckets' hubs."""
    hub = F.struct("fullness", "doc_id", "n_shingles")
    hubs = entries.groupBy("bucket").agg(F.max(hub).alias("hub"))
    small, large = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    met = entries.join(hubs, "bucket").where((F.col("doc_id") != F.col("hub.doc_id")) & (100 * small >= percent * large))
    fullest = met.groupBy(F.col("doc_id").alias("member")).agg(F.max("hub").alias("hub"))
    return fullest.select("member", F.col("hub.doc_id").alias("hub"))


def _open_cells(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of buckets with several groups, as (bucket, one, two, doc_id), dealt to cells of bounded size.

    Any two sets of different groups in a bucket meet in a cell. A large bucket is cut
    into parts and each cell holds two of them; parts of its largest group meet only
    those of other groups. Buckets that hold the same sets are taken once.
    """
    named = (
        entries.groupBy("bucket", "doc_id").agg((F.max("n_shingles") + SET_SHINGLES).alias("size"))
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    )
    held = named.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("mark")
    )
    buckets = (
        held.groupBy("bucket")
        .agg(
            F.max(F.struct("size", "component")).alias("main"),
            F.sum("size").alias("total"), F.sum("n").alias("n"), F.bit_xor("mark").alias("mark"),
            F.count(F.lit(1)).alias("groups"),
        )
        .where("groups > 1")
        .groupBy("mark", "n").agg(F.min(F.struct("bucket", "main", "total")).alias("b"))
        .select(
            "b.bucket", F.col("b.main.component").alias("main"), (F.col("b.total") <= CELL_SHINGLES).alias("whole"),
            F.ceil(F.col("b.main.size") / CELL_SHINGLES).alias("mains"),
            F.ceil((F.col("b.total") - F.col("b.main.size")) / CELL_SHINGLES).alias("others"),
        )
    )
    in_main, at = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    part = F.when(in_main, F.pmod(at, "mains")).otherwise(F.col("mains") + F.pmod(at, "others"))
    met = F.sequence(F.when(in_main, F.col("mains")).otherwise(F.lit(0)), F.col("mains") + F.col("others") - 1)
    pair = lambda one, two: F.struct(one.cast("long").alias("one"), two.cast("long").alias("two"))
    cells = F.when(F.col("whole"), F.array(pair(F.lit(0), F.lit(0)))).otherwise(
        F.transform(F.filter(met, lambda i: i != F.col("part")), lambda i: pair(F.least(i, "part"), F.greatest(i, "part")))
    )
    return (
        named.join(buckets, "bucket").withColumn("part", part)
        .select("bucket", "doc_id", F.explode(cells).alias("cell"))
        .select("bucket", "cell.one", "cell.two", "doc_id")
    )


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with an id of ``ids`` and few others, found without a shuffle of texts.

    Hashed ids set bits of a bitmap of fixed size, which is broadcast in blocks.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    blocks = ids.groupBy(F.bitmap_bucket_number(place(ids.columns[0])).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(ids.columns[0]))).alias("bits")
    )
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        docs.join(F.broadcast(blocks), F.bitmap_bucket_number(place("doc_id")) == F.col("block"))
        .where(F.getbit(byte, (at % 8).cast("int")) == 1)
        .select(*docs.columns)
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough; a hub's text goes with at most STAR_CHUNK others."""
    chunks = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / STAR_CHUNK).alias("chunks"))
    pairs = pairs.join(chunks, "hub").withColumn("chunk", F.pmod(F.xxhash64("member"), "chunks"))
    stars = pairs.select("hub", "chunk", "member").union(
        pairs.select("hub", "chunk", F.col("hub").alias("member")).distinct()
    )
    return (
        stars.join(_texts_of(docs, stars.select("member")), F.col("member") == F.col("doc_id"))
        .select("hub", "chunk", "member", "text", (F.col("member") != F.col("hub")).alias("leaf"))
        .repartition("hub", "chunk")
        .sortWithinPartitions("hub", "chunk", "leaf")
        .mapInPandas(_confirm_batches(shingle, percent), "member long, hub long")
    )


def _compared(cells: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the texts of each cell."""
    cell = ["bucket", "one", "two"]
    return (
        cells.join(_texts_of(docs, cells.select("doc_id")), "doc_id")
        .select(*cell, "doc_id", "text")
        .repartition(*cell)
        .sortWithinPartitions(*cell)
        .mapInPandas(_cell_batches(shingle, percent), "member long, hub long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (true for that one).
    A null, empty or blank text has no shingles and links to nothing. Rows that
    share a doc_id count as one document that has the links of each. A row
    without doc_id links to nothing, has no component_id and is kept.

    Equal sets are merged before buckets are built, so copies cost one row each.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInPandas(
        _print_batches(shingle),
        "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>",
    ).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    linkable = prints.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    lowest = linkable.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    copies = linkable.join(lowest, same).where("doc_id != first_id").select("doc_id", "first_id")
    _shared_entries(linkable.join(lowest, same).where("doc_id = first_id")).write.parquet(f"{folder}/entries")
    entries = _with_fullness(spark.read.parquet(f"{folder}/entries"))
    _candidates(entries, percent).write.parquet(f"{folder}/pairs")
    _confirmed(spark.read.parquet(f"{folder}/pairs"), docs, shingle, percent).write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links").union(copies))
    _open_cells(spark.read.parquet(f"{folder}/entries"), groups).write.parquet(f"{folder}/cells")
    _compared(spark.read.parquet(f"{folder}/cells"), docs, shingle, percent).write.parquet(f"{folder}/more-links")
    groups = connected_components(spark.read.parquet(f"{folder}/more-links").union(groups))
    return prints.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("doc_id")), F.lit(True)).alias("kept"),
    )

