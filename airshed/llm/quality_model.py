"""A quality score learned as a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature at a time, so that their sum is
one lookup table per feature. Tables for the most useful pairs of features are
then boosted on what is left. A text's score is the sum of its table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.boosting import RIDGE, bin_edges, gain, logistic, to_bins
from airshed.llm.words import runs_of, word_hashes

# Labelled documents that are read for training, the first by hashed id.
TRAINING_ROWS = 10_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, RATE = 150, 0.1

FEATURES = (
    "log words", "word length", "upper share", "digit share", "symbol share", "space share", "mark share",
    "distinct words", "distinct runs", "commonest byte", "log lines", "distinct lines",
)
_KIND = np.zeros(256, np.intp)  # 0 letters and others, then upper case, digits, symbols, space, marks
for _i, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}[]\\^~=_@", " \t\n\r", ".,;:!?"), 1):
    _KIND[list(_chars.encode())] = _i


def text_features(text: str | None) -> np.ndarray:
    """The features of one text; all zero if it has no words."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(len(FEATURES))
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    per_byte = np.bincount(raw, minlength=256)
    kinds = np.bincount(_KIND, per_byte, 6) / len(raw)
    runs = runs_of(words, 3)
    lines = text.split("\n")
    return np.array(
        [
            np.log(len(words)),
            len(raw) / len(words),
            *kinds[1:],
            len(np.unique(words)) / len(words),
            len(np.unique(runs)) / max(len(runs), 1),
            per_byte.max() / len(raw),
            np.log(len(lines)),
            len(set(lines)) / len(lines),
        ]
    )


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of each bin in the best tree of ``depth`` levels over one feature's bins."""
    if depth and len(g) > 1:
        left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
        at = int((gain(left_g, left_h) + gain(g.sum() - left_g, h.sum() - left_h)).argmax()) + 1
        return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + RIDGE))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a pair's bins into four quadrants: its gain and the step of each bin."""
    steps, most = np.zeros_like(g), -1.0
    for a in range(1, len(g)):
        upper = [x.cumsum(axis=1)[:, :-1] for x in (g[:a].sum(axis=0)[None], h[:a].sum(axis=0)[None])]
        lower = [x.cumsum(axis=1)[:, :-1] for x in (g[a:].sum(axis=0)[None], h[a:].sum(axis=0)[None])]
        won = sum(
            gain(s[0], s[1]) + gain(t[0] - s[0], t[1] - s[1])
            for s, t in ((upper, (g[:a].sum(), h[:a].sum())), (lower, (g[a:].sum(), h[a:].sum())))
        )[0]
        b = int(won.argmax()) + 1
        if won[b - 1] > most:
            most = float(won[b - 1])
            for rows in (slice(0, a), slice(a, None)):
                for columns in (slice(0, b), slice(b, None)):
                    steps[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + RIDGE)
    return most, steps


class QualityModel:
    """Lookup tables for features and for pairs of features."""

    def fit(self, values: np.ndarray, labels: np.ndarray) -> QualityModel:
        self.edges, self.pair_edges = bin_edges(values, BINS), bin_edges(values, PAIR_BINS)
        self.base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.tables = np.zeros((values.shape[1], BINS))
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        single, double = to_bins(values, self.edges), to_bins(values, self.pair_edges)
        score = np.full(len(labels), self.base)

        def gradients():
            p = logistic(score)
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for j, table in enumerate(self.tables):
                g, h = (np.bincount(single[:, j], x, BINS) for x in gradients())
                step = RATE * _tree(g, h)
                table += step
                score += step[single[:, j]]

        def of_pair(i, j):
            cell = double[:, i] * PAIR_BINS + double[:, j]
            return cell, [np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in gradients()]

        useful = sorted(combinations(range(values.shape[1]), 2), key=lambda p: -_quadrants(*of_pair(*p)[1])[0])
        self.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in useful[:PAIRS]}
        for _ in range(ROUNDS // 3):
            for p, table in self.pairs.items():
                cell, sums = of_pair(*p)
                step = RATE * _quadrants(*sums)[1]
                table += step
                score += step.ravel()[cell]
        return self

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        single, double = to_bins(values, self.edges), to_bins(values, self.pair_edges)
        score = self.base + self.tables[np.arange(values.shape[1]), single].sum(axis=1)
        for (i, j), table in self.pairs.items():
            score += table[double[:, i], double[:, j]]
        return logistic(score)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learns from documents (doc_id, text) with a label (doc_id, quality 0 or 1).

    Reads at most TRAINING_ROWS documents, chosen by the hash of their id. Null
    ids and labels are left out. Without any labelled document there is no model.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = rows.select("doc_id", "quality", _features_column()("text").alias("values")).toPandas()
    if measured.empty:
        return None
    values = np.stack(measured["values"].to_list())
    order = np.lexsort((*values.T, measured["doc_id"]))  # the same sums on every run
    return QualityModel().fit(values[order], measured["quality"].to_numpy(float)[order])


def _features_column():
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return features


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` plus score, the probability (0 to 1) that the text is of good quality.

    Null, empty and blank texts are scored by features of zero. Without a model
    every score is 0.5. Other columns pass through; an incoming score is replaced.
    """
    if model is None:
        return docs.drop("score").withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.predict(np.stack([text_features(t) for t in texts])))

    return docs.drop("score").withColumn("score", score("text"))
