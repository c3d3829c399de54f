"""Long passages that several documents share, found with a sparse suffix array.

Of every 26 neighbouring places in a text, the one whose next 25 words have the
smallest hash keeps its suffix, so a passage of 50 words keeps the same suffixes
wherever it stands. The suffixes of all documents are sorted by the hashes of
their next blocks of words; sorted neighbours of different documents that start
alike are candidates, and both texts are then compared word by word in both
directions to find where the match begins and ends.

Where three or more suffixes start alike, others may lie between two that match
longest. There all runs of 50 words are sorted too, so that each run that several
documents share has an equal neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.bitmaps import bitmap, bits_for, contains
from airshed.llm.words import runs_of, word_hashes
from airshed.session import run_folder

LEAST_WORDS = 50
KEYS = ["key_a", "key_b", "key_c"]
SUFFIX = "key_a long, key_b long, key_c long, doc_id long, place int"
PAIR = "low long, high long, shift int"
# Runs of words that are passed on together.
RUN_ROWS = 1 << 16


def _lowest_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, the place of the smallest."""
    place, reach = np.arange(len(hashes)), 1
    while reach < window:
        # Two runs that overlap or touch make a longer one.
        step = min(reach, window - reach)
        later = hashes[step:] < hashes[:-step]
        hashes = np.where(later, hashes[step:], hashes[:-step])
        place = np.where(later, place[step:], place[:-step])
        reach += step
    return place


def sampled_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the kept suffixes and, per place, the hashes of its next three blocks of words."""
    block = least // 2
    hashes = runs_of(words, block)
    window = least - block + 1
    if len(hashes) < window:
        return np.zeros(0, np.intp), np.zeros((0, 3), np.int64)
    places = np.unique(_lowest_places(hashes, window))
    padded = np.concatenate([hashes, np.zeros(2 * block, np.uint64)])
    return places, np.stack([padded[places + i * block] for i in range(3)], axis=1).view(np.int64)


def _suffix_batches(least: int):
    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sampled_suffixes(word_hashes(t), least) for t in batch["text"]]
            if not found:
                continue
            keys = np.vstack([k for _, k in found])
            yield pd.DataFrame(
                {
                    **{name: keys[:, i] for i, name in enumerate(KEYS)},
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(p) for p, _ in found]),
                    "place": np.concatenate([p for p, _ in found]).astype(np.int32),
                }
            )

    return suffixes


def _run_batches(least: int, crowded):
    """All runs of ``least`` words whose kept suffix starts like two others, by the bitmap ``crowded``."""
    block = least // 2

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                if len(words) < least:
                    continue
                hashes = runs_of(words, block)
                places = np.flatnonzero(contains(crowded.value, hashes[_lowest_places(hashes, least - block + 1)]))
                keys = runs_of(words, least)[places].view(np.int64)
                if len(places):
                    found.append(pd.DataFrame({"key_a": keys, "doc_id": doc_id, "place": places.astype(np.int32)}))
                    n += len(places)
                if n >= RUN_ROWS:
                    yield pd.concat(found)
                    found, n = [], 0
            if found:
                yield pd.concat(found)

    return runs


def _pairs_of_neighbours(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Pairs each sorted suffix with the nearest one before and after it that starts alike in another document."""
    start = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]))
    run = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(key))))
    rows = np.arange(len(key))
    pairs = []
    for other in (start[run] - 1, np.append(start[1:], len(key))[run]):
        mine = rows[(other >= 0) & (other < len(key))]
        mine = mine[key[other[mine]] == key[mine]]
        pairs.append((mine, other[mine]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    a, b = np.where(doc[a] < doc[b], a, b), np.where(doc[a] < doc[b], b, a)
    return pd.DataFrame({"low": doc[a], "high": doc[b], "shift": place[b] - place[a]}).drop_duplicates()


def _neighbour_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of neighbours in one sorted partition, and its first and last suffix with no ``high``.

    Rows with ``nth`` -2 name the keys of three or more suffixes, and those that a
    border of batches may part.

    The rows of the last document seen and one row before them are kept for the
    next batch, so the memory needed is bounded by one document.
    """
    part, kept, ends = TaskContext.get().partitionId(), None, []
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if kept is None else pd.concat([kept, batch])
        key, doc, place = (rows[c].to_numpy() for c in ("key_a", "doc_id", "place"))
        ends = [ends[0] if ends else (key[0], doc[0], place[0]), (key[-1], doc[-1], place[-1])]
        yield _pairs_of_neighbours(key, doc, place).assign(key=0, nth=-1)
        names, n = np.unique(key, return_counts=True)
        crowded = names[(n > 2) | (names == key[0]) | (names == key[-1])]
        yield pd.DataFrame({"low": 0, "high": None, "shift": 0, "key": crowded, "nth": -2}).astype({"high": "Int64"})
        other = np.flatnonzero((key != key[-1]) | (doc != doc[-1]))
        kept = rows.iloc[other[-1] if len(other) else 0 :]
    if ends:
        keys, docs, places = zip(*ends)
        yield pd.DataFrame(
            {"low": docs, "high": None, "shift": places, "key": keys, "nth": [2 * part, 2 * part + 1]}
        ).astype({"high": "Int64"})


def _matches(a: np.ndarray, b: np.ndarray, shift: int, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` equal words of ``a`` and of ``b`` moved by ``shift``, as places in ``a``."""
    first = max(0, -shift)
    n = min(len(a), len(b) - shift) - first
    if n < least:
        return []
    edge = np.flatnonzero(np.diff(a[first : first + n] == b[first + shift : first + shift + n], prepend=False, append=False))
    return [(int(s) + first, int(e) + first) for s, e in zip(edge[::2], edge[1::2]) if e - s >= least]


def _extend(least: int):
    """Spans of the matches between two texts, for either text."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for low, high, shifts, text_a, text_b in batch.itertuples(index=False):
                a, b = word_hashes(text_a), word_hashes(text_b)
                for shift in shifts:
                    for start, end in _matches(a, b, int(shift), least):
                        found.append((low, start, end, high))
                        found.append((high, start + int(shift), end + int(shift), low))
            yield pd.DataFrame(found, columns=["doc_id", "start", "end", "other"]).astype("int64")

    return extend


def _neighbours(rows: DataFrame, order: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Pairs of neighbours among the sorted rows, and the keys that three or more rows share.

    The rows are stored first, as sorting them by range reads them twice.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{path}-unsorted")
    rows = spark.read.parquet(f"{path}-unsorted")
    (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(_neighbour_batches, f"{PAIR}, key long, nth long")
        .write.parquet(path)
    )
    neighbours = spark.read.parquet(path)
    # Two rows per partition: neighbours that a partition border parts.
    border = neighbours.where("nth >= 0").orderBy("nth").toPandas()
    across = _pairs_of_neighbours(*(border[c].to_numpy() for c in ("key", "low", "shift"))) if len(border) else border
    pairs = neighbours.where("high IS NOT NULL").select("low", "high", "shift")
    if len(across):
        pairs = pairs.union(spark.createDataFrame(across, PAIR))
    return pairs, neighbours.where("nth = -2").select("key")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents (doc_id, text) with passages of at least ``least_words`` words that other documents have too.

    Returns one row per such document: doc_id, n_repeated (words inside such
    passages), passages (array of struct start, end: places of words, end
    exclusive, overlapping ones joined) and others (ids of documents it was
    matched with; chained neighbours, not all that share the passage). Words are
    runs without white space, A-Z read as a-z. Documents without such a passage,
    with a null text or without doc_id give no row. Rows with the same doc_id
    count as one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suffixes = docs.mapInPandas(_suffix_batches(least_words), SUFFIX)
    pairs, crowded = _neighbours(suffixes, [*KEYS, "doc_id", "place"], f"{folder}/neighbours")
    bits = bits_for(spark.read.parquet(f"{folder}/neighbours-unsorted").count() // 4)
    cells = crowded.select(F.pmod("key", F.lit(bits)).alias("cell"))
    shared = spark.sparkContext.broadcast(bitmap(cells, bits))
    runs = docs.mapInPandas(_run_batches(least_words, shared), "key_a long, doc_id long, place int")
    pairs = pairs.union(_neighbours(runs, ["key_a", "doc_id", "place"], f"{folder}/runs")[0])
    side = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    spans = (
        pairs.groupBy("low", "high").agg(F.collect_set("shift").alias("shifts"))
        .join(side("low"), "low").join(side("high"), "high")
        .select("low", "high", "shifts", "text_low", "text_high")
        .mapInPandas(_extend(least_words), "doc_id long, start long, end long, other long")
    )
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:long,end:long>>"),
        _join_span,
    )
    return (
        spans.groupBy("doc_id")
        .agg(joined.alias("passages"), F.array_sort(F.collect_set("other")).alias("others"))
        .select(
            "doc_id",
            F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_repeated"),
            "passages",
            "others",
        )
    )


def _join_span(done, span):
    """Adds a span, in order of start, to the joined ones."""
    last = F.get(done, F.size(done) - 1)
    longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    return F.when(
        (F.size(done) > 0) & (span["start"] <= last["end"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)),
    ).otherwise(F.concat(done, F.array(span)))
