"""Collocations, mined from a weighted de Bruijn graph of word sequences.

The longest phrases are the edges of the graph and lead from their first words to
their last words; an edge weighs as much as its phrase occurs. Shorter phrases are
never counted by themselves: a node occurs as often as its edges lead on, plus the
times that the text ends in it. Nodes whose flow runs on along a single edge are
folded into that longer phrase.

A phrase that is too rare isn't asked for, so it needs no edge: where the next word
would make a phrase too rare, the text counts as ending before it. This leaves the
counts of all other phrases as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.bitmaps import MOST_BITS, bits_for, contains, joined
from airshed.llm.words import byte_table, hashed_spans, runs_of
from airshed.session import run_folder

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS = byte_table(PIECE_ENDS)
_GAPS = byte_table(PIECE_ENDS + b" \t")
# Bytes of text whose phrases are counted together in a task.
CHUNK = 1 << 22
# Blocks in which the occurrences of cells are added up; a cell's place in its block fits in two bytes.
BLOCKS = MOST_BITS >> 16
# Parts in which each language is ranked before the last ranking.
PARTS = 64
KEY = ["lang", "phrase"]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Lower-case texts of one language, joined by line ends, in chunks of about CHUNK bytes."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text.encode("utf-8", "surrogatepass").lower())
                size += len(held[-1])
                if size >= CHUNK:
                    yield lang, b"\n".join(held)
                    held, size = [], 0
            if held:
                yield lang, b"\n".join(held)


class _Words:
    """The words of a chunk: their hashes, places in ``raw`` and whether a piece goes on after each."""

    def __init__(self, lang: str, raw: bytes):
        self.raw = raw
        self.hashes, self.starts, self.ends = hashed_spans(raw, _GAPS)
        self.hashes ^= hashed_spans(b"=" + lang.encode(), byte_table(b""))[0]
        marks = np.concatenate([[0], np.cumsum(_ENDS[np.frombuffer(raw, np.uint8)], dtype=np.int32)])
        piece = marks[self.starts]
        self.goes_on = np.append(piece[1:] == piece[:-1], False)[: len(piece)]

    def phrase(self, at: int, n: int) -> str:
        spans = zip(self.starts[at : at + n].tolist(), self.ends[at : at + n].tolist())
        return b" ".join([self.raw[s:e] for s, e in spans]).decode("utf-8", "surrogatepass")


def _count_cells(bits: int, least: int, longest: int):
    """Occurrences of phrases by hashed cell, one row per block of cells; more than ``least`` count as ``least``."""
    held = np.uint64(bits // BLOCKS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, raw in _chunks(batches):
            words = _Words(lang, raw)
            whole, hashes = np.ones(len(words.hashes), bool), []
            for n in range(1, longest + 1):
                hashes.append(runs_of(words.hashes, n)[whole])
                whole = whole[:-1] & words.goes_on[n - 1 : -1]
            cells, n = np.unique(np.concatenate(hashes) & np.uint64(bits - 1), return_counts=True)
            blocks, first = np.unique(cells // held, return_index=True)
            parts = lambda values: [x.tobytes() for x in np.split(values, first)[1:]]
            n = np.minimum(n, least).astype(np.min_scalar_type(least))
            places = parts((cells % held).astype(np.uint16))
            yield pd.DataFrame({"block": blocks.astype(np.int32), "cells": places, "n": parts(n)})

    return count


def _frequent_cells(bits: int, least: int):
    """A bitmap of the cells of each block with ``least`` occurrences or more; a block's rows follow each other."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, total = None, None
        packed = lambda: (block, np.packbits(total >= least, bitorder="little").tobytes())
        for batch in batches:
            found = []
            for at, cells, n in zip(batch["block"], batch["cells"], batch["n"]):
                if at != block:
                    found += [packed()] if block is not None else []
                    block, total = at, np.zeros(bits // BLOCKS, np.int64)
                total[np.frombuffer(cells, np.uint16)] += np.frombuffer(n, np.min_scalar_type(least))
            yield pd.DataFrame(found, columns=["block", "bits"])
        if block is not None:
            yield pd.DataFrame([packed()], columns=["block", "bits"])

    return find


def _flows(longest: int, frequent):
    """For each word, the longest phrase from there on that isn't too rare, with its occurrences.

    The empty phrase counts the words that are too rare themselves.
    """

    def flows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, raw in _chunks(batches):
            words = _Words(lang, raw)
            whole = contains(frequent.value, runs_of(words.hashes, 1))
            found = [("", 0, int((~whole).sum()))]
            for n in range(1, longest + 1):
                longer = np.zeros(len(whole), bool)
                if n < longest:
                    known = contains(frequent.value, runs_of(words.hashes, n + 1))
                    longer[:-1] = whole[:-1] & words.goes_on[n - 1 : -1] & known
                at = np.flatnonzero(whole & ~longer)
                _, first, count = np.unique(runs_of(words.hashes, n)[at], return_index=True, return_counts=True)
                found += [(words.phrase(i, n), n, c) for i, c in zip(at[first].tolist(), count.tolist())]
                whole = longer[:-1]
            yield pd.DataFrame(found, columns=["phrase", "words", "n"]).assign(lang=lang)

    return flows


def _counts(flows: DataFrame, longest: int) -> list[DataFrame]:
    """Occurrences of the phrases of each length, from one to ``longest`` words, by the flow through the graph."""
    levels = [flows.where(F.col("words") == longest).select(*KEY, "n")]
    for n in reversed(range(1, longest)):
        through = levels[0].select("lang", _first(F.lit(n)).alias("phrase"), "n")
        ends = flows.where(F.col("words") == n).select(*KEY, "n")
        levels.insert(0, through.unionAll(ends).groupBy(*KEY).agg(F.sum("n").alias("n")))
    return levels


def _first(words):
    """The first ``words`` words of the phrase."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def _after(words):
    """The phrase without its first ``words`` words."""
    return _first(words - F.size(F.split("phrase", " ")))


def _best(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language, ranked in parts first so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    leading = rows.withColumn("_place", F.row_number().over(part)).where(F.col("_place") <= top).drop("_place")
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top)


def mine_phrases(
    docs: DataFrame, least: int = 10, longest: int = 3, percent: int = 50, top: int | None = 2000
) -> DataFrame:
    """The strongest phrases of two to ``longest`` words per language of ``docs`` (text, lang).

    Texts are read with A-Z in lower case and split into pieces at ``.,;:!?`` and
    line ends, and pieces into words at spaces and tabs. Phrases lie within pieces
    and occur at least ``least`` times. A phrase is scored where it holds together
    worst: of all cuts in two, by the smallest 1000000 * a * a / (l * r), rounded
    down, with a, l and r the occurrences of the phrase and its two parts. Phrases
    are left out if a longer one with at least ``percent`` of their occurrences
    holds them.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score; the
    first ``top`` of each language, or all without a rank if ``top`` is None. A null
    lang reads ``und``. Null and empty texts have no words; repeated rows count
    each time; an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    bits = bits_for(size // 16)
    frequent = (
        texts.mapInPandas(_count_cells(bits, least, longest), "block int, cells binary, n binary")
        .repartition("block").sortWithinPartitions("block")
        .mapInPandas(_frequent_cells(bits, least), "block int, bits binary")
    )
    frequent = spark.sparkContext.broadcast(joined(frequent, bits))
    (
        texts.mapInPandas(_flows(longest, frequent), "phrase string, words int, n long, lang string")
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        .write.parquet(f"{folder}/flows")
    )
    flows = spark.read.parquet(f"{folder}/flows")
    total = flows.groupBy("lang").agg(F.sum("n").alias("n"))  # every word starts one flow
    levels = _counts(flows, longest)
    counted = levels[0].withColumn("words", F.lit(1))
    for n, level in enumerate(levels[1:], 2):
        counted = counted.unionAll(level.withColumn("words", F.lit(n)))
    counted.where(F.col("n") >= least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    phrases = counts.where("words > 1")
    # The strongest edge into or out of each node takes the node with it if it carries enough of its flow.
    ways = F.array(_first(F.col("words") - 1), _after(F.lit(1)))
    edges = phrases.where("words > 2").select("lang", F.explode(ways).alias("phrase"), "n")
    carried = edges.groupBy(*KEY).agg(F.max("n").alias("carried"))
    alone = phrases.join(carried, KEY, "left").where(
        F.col("carried").isNull() | (F.col("carried") * 100 < F.col("n") * percent)
    )
    cut = alone.select(*KEY, F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    scored = (
        cut.withColumns({"l_part": _first(F.col("k")), "r_part": _after(F.col("k"))})
        .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
        .withColumns({"top": exact("a") * exact("a") * 1000000, "bottom": exact("l") * exact("r")})
        .groupBy(*KEY, "a").agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("worst"))
        .select(*KEY, "a", "worst.l", "worst.r", "worst.score")
    )
    columns = ["phrase", "a", "l", "r", "n", "score"]
    if top is None:
        return scored.join(total, "lang").select("lang", *columns)
    return _best(scored, top).join(total, "lang").select("lang", "rank", *columns)
