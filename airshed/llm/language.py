"""Language identification by nearest centroid.

A text becomes a vector of hashed letter-trigram counts, weighted by TF-IDF and
scaled to length one. Each language has several centroids, found by clustering
its training texts, so that different kinds of text keep their own. A text gets
the language of the centroid with the highest cosine, and is rejected if even
that one is farther away than almost any training text was from its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.words import PIECE

UNKNOWN = "und"
DIMENSIONS = 1 << 13
CENTROIDS = 4
# Training texts per language, the first by hashed id.
TEXTS_PER_LANGUAGE = 400
# Share of the lowest cosine of any training text that a text must reach.
TOLERANCE = 0.5
# Trigrams of a text that is short: it holds few of its language's trigrams, so less is asked of it.
SHORT = 200

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed byte trigrams of the lower-case letters; None without a letter."""
    if not text or not (any(c.isalpha() for c in text[:64]) or any(c.isalpha() for c in text)):
        return None
    counts = np.zeros(DIMENSIONS, np.float32)
    raw = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    raw = b" " + raw + b" "
    for at in range(0, len(raw), PIECE):
        b = np.frombuffer(raw[at : at + PIECE + 2], np.uint8).astype(np.uint32)
        if len(b) > 2:
            code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
            code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            counts += np.bincount(code, minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from the text farthest from the centroids so far."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        far = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[far]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        groups = [vectors[nearest == i].mean(axis=0) for i in range(len(centroids)) if (nearest == i).any()]
        centroids = _unit(np.array(groups))
    return centroids


@dataclass
class LanguageModel:
    """Centroids of all languages, one per row, and the lowest cosine that is accepted."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is near enough."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ _unit(np.log1p(counts) * self.weights)
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        n = float(counts.sum())
        return self.languages[best], score, score >= self.least * (n / (n + SHORT)) ** 0.5


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns from ``docs`` (doc_id, text, lang); rows with a null in text or lang are left out.

    At most TEXTS_PER_LANGUAGE texts of each language are read, chosen by the hash
    of their id, so the training set is the same at every size.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("at"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("at", "doc_id"))
    chosen = known.withColumn("nth", nth).where(F.col("nth") <= TEXTS_PER_LANGUAGE).select("doc_id").distinct()
    rows = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
        .join(F.broadcast(chosen), "doc_id", "left_semi")
        .toPandas().sort_values(["lang", "doc_id", "text"])
    )
    rows["counts"] = [trigram_counts(t) for t in rows["text"]]
    rows = rows[rows["counts"].notna()]
    if rows.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), 0.0)
    counts = np.stack(rows["counts"].to_list())
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(counts) * weights)
    languages, centroids, least = [], [], 1.0
    for language in sorted(rows["lang"].unique()):
        own = vectors[(rows["lang"] == language).to_numpy()]
        found = _cluster(own, CENTROIDS)
        languages += [language] * len(found)
        centroids.append(found)
        least = min(least, float((own @ found.T).max(axis=1).min()))
    return LanguageModel(languages, np.vstack(centroids).astype(np.float32), weights, TOLERANCE * least)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus lang_pred, score (0 to 1) and accepted, from ``text`` alone.

    A null text and one without a letter get ``und``, score 0 and are not
    accepted. Other columns pass through; incoming columns with the three names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return (
        docs.drop("lang_pred", "score", "accepted")
        .withColumn("_found", predict("text"))
        .select("*", "_found.*").drop("_found")
    )
