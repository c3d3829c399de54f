"""Ranked search for many items at once, by descending two trees together.

Items and documents are vectors over the items' terms. In either tree, a node
holds the largest value of each term below it, so the product of an item node and
a document node is a bound on every score between the two. A pair of nodes whose
bound lies below the weakest score that any of its items still lists is left out
with everything below it; at the leaves, the products are the scores themselves.

Items are taken in blocks of bounded size, and each block is a search of its own over
all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.words import byte_table, hashed_spans
from airshed.session import run_folder

# Terms are runs of digits, letters and characters beyond ASCII.
_GAPS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
# Numbers in the matrix of a block of items, and in that of the documents compared at once.
CELLS = 1 << 22
FAN_OUT = 8
# One document in so many is searched first, for bounds on what the items will list.
FIRST_SHARE = 32


def terms_of(text: str | None) -> np.ndarray:
    """A hash for each term of ``text``, A-Z read as a-z."""
    return hashed_spans((text or "").encode("utf-8", "surrogatepass").lower(), _GAPS)[0]


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Blocks of items: their ids, the sorted terms of all, and how often each item holds each term."""

    def block(held):
        terms = np.unique(np.concatenate([t for _, t in held]))
        counts = [np.bincount(np.searchsorted(terms, t), minlength=len(terms)) for _, t in held]
        return [i for i, _ in held], terms, np.array(counts)

    held, known = [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        terms = terms_of(text)
        if not len(terms):
            continue
        if held and (len(held) + 1) * (known + len(terms)) > CELLS:
            yield block(held)
            held, known = [], 0
        held.append((item_id, terms))
        known += len(terms)
    if held:
        yield block(held)


def _count_terms(wanted):
    """Per document: its number of terms, and which of the ``wanted`` ones it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = wanted.value
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = terms_of(text)
                at = np.searchsorted(known, hashes)
                at = at[known[np.minimum(at, len(known) - 1)] == hashes]
                found.append((doc_id, len(hashes), *np.unique(at, return_counts=True)))
            rows = pd.DataFrame(found, columns=["doc_id", "n", "terms", "counts"])
            yield rows[rows["n"] > 0]

    return count


def _holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents hold each term."""
    for batch in batches:
        if len(batch):
            terms, n = np.unique(np.concatenate(batch["terms"].to_numpy()), return_counts=True)
            yield pd.DataFrame({"term": terms, "df": n})


def _levels(rows: np.ndarray) -> list[np.ndarray]:
    """A tree over ``rows``, root first; each node has the largest values of FAN_OUT nodes below it."""
    levels = [rows]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN_OUT)))
    return levels


def _below(alive: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Pairs of nodes of the next levels whose parents are alive."""
    down = lambda n, m: np.arange(m) // (FAN_OUT if m > n else 1)
    return alive[np.ix_(down(alive.shape[0], rows), down(alive.shape[1], columns))]


def _search(items: list[np.ndarray], docs: list[np.ndarray], weakest: np.ndarray):
    """Items, documents and scores of all pairs that reach the item's ``weakest`` score and are above 0."""
    floors = [weakest]
    while len(floors) < len(items):
        floors.insert(0, np.minimum.reduceat(floors[0], np.arange(0, len(floors[0]), FAN_OUT)))
    depth = max(len(items), len(docs))
    alive = np.ones((1, 1), bool)
    for i in range(depth):
        # The deeper tree starts first, so that both reach their leaves together.
        a, d = max(i - depth + len(items), 0), max(i - depth + len(docs), 0)
        alive = _below(alive, len(docs[d]), len(items[a]))
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bound = docs[d][rows] @ items[a][columns].T
        near = np.ix_(rows, columns)
        alive[near] &= (bound >= floors[a][columns]) & (bound > 0)
    row, column = np.nonzero(alive[near])
    return columns[column], rows[row], bound[row, column]


class _Best:
    """The best documents seen for each item, and the score a further one has to reach."""

    def __init__(self, weakest: np.ndarray, top: int):
        self.weakest, self.top = weakest.copy(), top
        self.rows = pd.DataFrame({"item": [], "doc_id": [], "score": []}).astype("int64")

    def add(self, item, doc_id, score) -> None:
        new = pd.DataFrame({"item": item, "doc_id": doc_id, "score": score}).astype("int64")
        rows = pd.concat([self.rows, new]).sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
        self.rows = rows.groupby("item").head(self.top)
        full = self.rows.groupby("item")["score"].agg(["size", "min"]).query(f"size == {self.top}")["min"]
        self.weakest[full.index] = np.maximum(self.weakest[full.index], full)


def _rank(tree, top: int, n_docs: int, n_terms: int):
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weakest = tree.value
        best = _Best(weakest, top)
        width, kind = items[0].shape[1], items[0].dtype
        step = max(CELLS // width, 1)
        for batch in batches:
            batch = batch[batch["terms"].str.len() > 0]
            # Documents that repeat the same term most, often of one language, lie together.
            leading = [t[c.argmax()] for t, c in zip(batch["terms"], batch["counts"])]
            batch = batch.iloc[np.lexsort((batch["n"], leading))] if len(batch) else batch
            for start in range(0, len(batch), step):
                part = batch.iloc[start : start + step]
                held = part["terms"].str.len().to_numpy()
                tf = np.concatenate(part["counts"].to_numpy()).astype(np.int64)
                m = np.repeat(75 + 25 * part["n"].to_numpy() * n_docs // n_terms, held)
                docs = np.zeros((len(part), width), kind)
                docs[np.repeat(np.arange(len(part)), held), np.concatenate(part["terms"].to_numpy())] = (
                    1_000_000_000 * tf // (1000 * tf + 12 * m)
                )
                item, doc, score = _search(items, _levels(docs), best.weakest)
                best.add(item, part["doc_id"].to_numpy()[doc], score)
        yield best.rows

    return rank


def _search_block(spark: SparkSession, docs: DataFrame, terms: np.ndarray, counts: np.ndarray, top: int, folder: str):
    """The best ``top`` documents for each item of a block: item (its place), rank, doc_id, score."""
    wanted = spark.sparkContext.broadcast(terms)
    docs.mapInPandas(_count_terms(wanted), "doc_id long, n long, terms array<int>, counts array<int>").write.parquet(folder)
    found = spark.read.parquet(folder)
    n_docs, n_terms = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(terms), np.int64)
    holders = found.select("terms").mapInPandas(_holders, "term int, df long").groupBy("term").agg(F.sum("df"))
    for term, n in holders.collect():  # at most one row for each term of the block
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()])
    vectors = counts * weight
    # Whole numbers below 2**53 are exact as doubles, whose products are faster.
    exact = vectors.sum(axis=1).max() * 1_000_000 < 1 << 53
    order = np.argsort(np.where(counts > 0, df, -1).argmax(axis=1), kind="stable")
    tree = _levels(vectors[order].astype(np.float64 if exact else np.int64))

    def ranked(rows: DataFrame, weakest: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast((tree, weakest))
        best = rows.mapInPandas(_rank(shared, top, n_docs, n_terms), "item int, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        return best.withColumn("rank", place).where(F.col("rank") <= top)

    weakest = np.zeros(len(order), np.int64)
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0
    for item, score in ranked(found.where(first), weakest).where(F.col("rank") == top).select("item", "score").collect():
        weakest[item] = score
    return ranked(found, weakest), order


def search_ranked(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z read as a-z.
    A document scores the weight of each of the item's terms, repeats included,
    times a share that grows with the term's occurrences in the document and falls
    with the document's length; the weight is the greater the fewer documents hold
    the term. Documents with a score of 0 aren't listed; equal scores go by doc_id.

    Null and empty texts have no terms: such items list nothing, and such documents
    count nowhere. Documents without a doc_id are left out; rows that share one are
    ranked each by itself. Equal items are listed once. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "search")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    columns = ["item_id", "rank", "doc_id", "score"]
    spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long").write.parquet(f"{folder}/ranked")
    for i, (ids, terms, counts) in enumerate(_item_blocks(items)):
        best, order = _search_block(spark, docs, terms, counts, top, f"{folder}/terms-{i}")
        names = spark.createDataFrame([(place, ids[at]) for place, at in enumerate(order)], f"item int, item_id {id_type}")
        best.join(F.broadcast(names), "item").select(*columns).write.mode("append").parquet(f"{folder}/ranked")
    return spark.read.parquet(f"{folder}/ranked")
