"""Scores texts with a hierarchical Pitman-Yor language model.

Every context is a restaurant that seats the words following it as customers; a
table serves one word, and each table sends one customer on to the parent
restaurant. Every preceding word has a restaurant of its own, and all of these
share the root, whose tables are dealt evenly over the vocabulary.

The seating is sampled by Gibbs steps. Pairs of a word and the one before it are
dealt to buckets by their rarer word: by the word itself unless it is frequent, then
by the preceding one unless that is frequent too. So a bucket holds everything about
the rare words that it deals with, except how many customers and tables a preceding
word has elsewhere. These totals are exchanged between rounds: those of frequent words
are broadcast, those of all others are joined. A word's probability is averaged over
the samples of the last round.

Pairs that are common in a sample of the text are counted before they are shuffled and
their probabilities are broadcast. Which pairs these are saves work and leaves none out.
All others are shuffled and stored in packed form, one row for each chunk of text and
bucket, and so are the sums that the buckets return for the texts of a chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.words import mix, word_hashes
from airshed.session import run_folder

# Bounds of what is broadcast: words with their totals, and pairs dealt to slots of 12 bytes.
FREQUENT_WORDS = 1 << 18
COMMON_PAIRS = 1 << 20
SLOT_BITS = 21
# Text in which common pairs are looked for.
SAMPLE_BYTES = 1 << 25
DISCOUNT = 0.7
STRENGTH = 1.0
# Sweeps of each round; the first only gives every word one table in each of its restaurants.
ROUNDS = (0, 2, 5)
SAMPLES = 3  # the last sweeps of the last round
# Text per bucket, words counted together in a task, and the most files that buckets are spread over.
BUCKET_BYTES = 1 << 24
CHUNK_WORDS = 1 << 20
MOST_FILES = 1 << 15
# Each text ends with this word, which also precedes the next text.
END = np.uint64(1)
# Up to so many customers the number of their tables is drawn exactly.
EXACT = 64
# Marks the hash of a rare word, which makes it negative; frequent words go by their place.
_RARE = np.uint64(1 << 63)


def _chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and ends of some texts at a time, and how many each text has."""
    held, size = [], 0
    for i, text in enumerate(texts):
        held.append(np.append(word_hashes(text), END))
        size += len(held[-1])
        if size >= CHUNK_WORDS or i == len(texts) - 1:
            yield np.concatenate(held), np.array([len(words) for words in held])
            held, size = [], 0


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Compresses rows of 8-byte numbers, bytes of the same weight together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, columns: int, dtype: type) -> np.ndarray:
    raw = pa.decompress(packed, 8 * rows * columns, "zstd", asbytes=True)
    planes = np.frombuffer(raw, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(rows, columns)


class _Frequent:
    """The frequent words with their counts, at most one in each slot."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """Of ``words`` in one slot, the first stays."""
        _, first = np.unique(_slots(words), return_index=True)
        first.sort()
        self.words, self.counts = words[first], counts[first]
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.places[_slots(self.words)] = np.arange(len(first))

    def pairs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of whole texts and those before them: places of frequent words, negative hashes of others."""
        words = (hashes | _RARE).view(np.int64)
        if len(self.words):
            at = self.places[_slots(hashes)]
            words = np.where(self.words[at] == hashes, at, words)
        return words, np.roll(words, 1)


def _pair_hash(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(mix(words.view(np.uint64) + np.uint64(1)) + before.view(np.uint64))


class _Common:
    """The common pairs, at most one in each slot."""

    def __init__(self, pairs: np.ndarray):
        """Of ``pairs`` in one slot, the last stays."""
        self.pairs = np.zeros(1 << SLOT_BITS, np.uint64)
        self.pairs[_slots(pairs)] = pairs

    def slots(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The slot of each pair, or -1 if it isn't common."""
        pairs = _pair_hash(words, before)
        slots = _slots(pairs)
        return np.where(self.pairs[slots] == pairs, slots, -1)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for hashes, _ in _chunks(batch["text"]):
            words, n = np.unique(hashes, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})


def _count_pairs(frequent):
    """Counts the pairs that end with a frequent word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, _ in _chunks(batch["text"]):
                words, before = frequent.value.pairs(hashes)
                pairs, n = np.unique(_pair_hash(words, before)[words >= 0], return_counts=True)
                yield pd.DataFrame({"pair": pairs.view(np.int64), "n": n})

    return count


def _dealt(words: np.ndarray, before: np.ndarray, n: np.ndarray, text: np.ndarray, buckets: int) -> pd.DataFrame:
    """A packed row for each bucket that pairs are dealt to."""
    home = np.where(words < 0, words, np.where(before < 0, before, _pair_hash(words, before).view(np.int64)))
    bucket = (mix(home.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    # Rare words lie together, and texts in their order: both pack well.
    group = (4 * bucket + 2 * (words < 0) + (before < 0)).astype(np.min_scalar_type(4 * buckets))
    order = np.argsort(group, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    parts = np.split(np.stack([x[order] for x in (words, before, n, text)]), first[1:], axis=1) if len(found) else []
    for part in parts:
        part[3, 1:] = np.diff(part[3])
    return pd.DataFrame({"bucket": found, "pairs": [len(p[0]) for p in parts], "packed": [_pack(p) for p in parts]})


def _customers(shared, buckets: int):
    """What the buckets have to know: word, the one before, n (times seen in training) and place of the text.

    Places count within a chunk of texts; one row of each chunk holds the keys of
    its texts. Common pairs are summed up over texts and belong to no chunk.
    """

    def customers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, common = shared.value
        # By slot: the pair that was found, and how often in training.
        found, sums = np.zeros(1 << SLOT_BITS, bool), np.zeros(1 << SLOT_BITS, np.int64)
        pair = np.zeros((1 << SLOT_BITS, 2), np.int64)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for hashes, sizes in _chunks(batch["text"]):
                texts = batch.iloc[done : done + len(sizes)]
                done += len(sizes)
                words, before = frequent.pairs(hashes)
                n = np.repeat(texts["trained"].to_numpy(np.int64), sizes)
                slots = common.slots(words, before)
                often, rare = slots >= 0, slots < 0
                sums += np.bincount(slots[often], n[often], minlength=len(sums)).astype(np.int64)
                found[slots[often]] = True
                pair[slots[often], 0], pair[slots[often], 1] = words[often], before[often]
                text = np.repeat(np.arange(len(sizes)), sizes)
                rows = _dealt(words[rare], before[rare], n[rare], text[rare], buckets)
                keys = [texts["key"].to_numpy(np.int64).tobytes()] + [None] * len(rows)
                yield rows.assign(chunk=chunk, texts=len(sizes), keys=keys[: len(rows)])
                chunk += 1
        word, before = np.ascontiguousarray(pair[found].T)
        yield _dealt(word, before, sums[found], np.zeros_like(word), buckets).assign(chunk=-1, texts=0, keys=None)

    return customers


def _pairs(rows: pd.DataFrame) -> np.ndarray:
    """Word, the one before, n and place of the text of a bucket's pairs; places go on from row to row."""
    start, found = 0, []
    for packed, pairs, texts in zip(rows["packed"], rows["pairs"], rows["texts"]):
        part = _unpack(packed, 4, pairs, np.int64)
        part[3] = np.cumsum(part[3]) + start
        found.append(part)
        start += texts
    return np.concatenate(found, axis=1)


def _log_ways() -> np.ndarray:
    """Logarithms of the weights of all ways to seat n customers at t tables."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[0, 0] = 0.0
    tables = np.arange(1, EXACT + 1)
    for n in range(EXACT):
        join = np.where(tables <= n, np.log(np.maximum(n - DISCOUNT * tables, 1e-300)), -np.inf)
        ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], ways[n, 1:] + join)
    return ways


_WAYS = _log_ways()


def seat(customers: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A number of tables for each group of customers who eat the same in one restaurant.

    ``opening`` is the weight of a new table, against the customers at a table less
    the discount. Beyond EXACT customers, further ones come in groups that grow
    with the number of those seated.
    """
    tables = np.minimum(customers, 1)
    size = np.minimum(customers, EXACT)
    order = np.argsort(size, kind="stable")
    order = order[np.searchsorted(size[order], 2) :]
    for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
        if not len(rows):
            continue
        n = size[rows[0]]
        log = _WAYS[n, 1 : n + 1] + np.log(opening[rows])[:, None] * np.arange(1, n + 1)
        chance = np.cumsum(np.exp(log - log.max(axis=1, keepdims=True)), axis=1)
        drawn = rng.random(len(rows)) * chance[:, -1]
        tables[rows] = 1 + (chance[:, :-1] <= drawn[:, None]).sum(axis=1)
    rows, seated = np.flatnonzero(customers > EXACT), EXACT
    while len(rows):
        group = np.minimum(seated // 8, customers[rows] - seated)
        chance = opening[rows] / (opening[rows] + seated - DISCOUNT * tables[rows])
        tables[rows] += rng.binomial(group, chance)
        seated += seated // 8
        rows = rows[customers[rows] > seated]
    return tables


class _Totals(NamedTuple):
    """What all buckets know of the round before: customers and tables, in two columns."""

    before: np.ndarray  # of the restaurants of frequent words
    words: np.ndarray  # of frequent words in the root
    root: np.ndarray  # of all words in the root
    vocabulary: int

    @property
    def opening(self) -> float:
        """The weight of a new table in the root for one word."""
        return (STRENGTH + DISCOUNT * self.root[1]) / (self.vocabulary + 1)


class _Bucket:
    """Pairs of words, and the seating of the second in the restaurant of the first."""

    def __init__(self, pairs: np.ndarray, joined: pd.DataFrame, totals: _Totals):
        words, befores, n = pairs[:3]
        self.words, word = np.unique(words, return_inverse=True)
        self.befores, before = np.unique(befores, return_inverse=True)
        pairs, self.pair = np.unique(word * len(self.befores) + before, return_inverse=True)
        self.word, self.before = np.divmod(pairs, len(self.befores))
        self.customers = np.bincount(self.pair, n, minlength=len(pairs)).astype(np.int64)
        self.tables = np.zeros(len(pairs), np.int64)

        known = np.zeros((len(self.befores), 2))
        often = self.befores >= 0
        known[often] = totals.before[self.befores[often]]
        known[np.searchsorted(self.befores, joined["place"].to_numpy())] = joined[["customers", "tables"]].to_numpy()
        self.all, self.share = (STRENGTH + known * [1, DISCOUNT])[self.before].T

        # The root's customers and tables of each word; those of frequent words stay the same for a round.
        self.totals = totals
        self.rare = self.words < 0
        self.root = np.zeros((len(self.words), 2), np.int64)
        self.root[~self.rare] = totals.words[self.words[~self.rare]]
        self._seat(lambda customers, opening: np.minimum(customers, 1))

    def _above(self, leaving=0) -> np.ndarray:
        """The root's probability of each pair's word, with ``leaving`` customers set aside."""
        customers, tables = self.root[self.word].T
        staying = np.maximum(customers - leaving, 0)
        return (staying - DISCOUNT * np.minimum(tables, staying) + self.totals.opening) / (STRENGTH + self.totals.root[0])

    def _seat(self, draw) -> None:
        """Seats all customers anew, in the restaurants and then in the root; a pair's own tables don't count for it."""
        self.tables = draw(self.customers, self.share * self._above(self.tables))
        customers = self.sent()[self.rare]
        self.root[self.rare, 0] = customers
        self.root[self.rare, 1] = draw(customers, np.full(len(customers), self.totals.opening))

    def sweep(self, rng: np.random.Generator) -> None:
        """One Gibbs step for each word in each restaurant."""
        self._seat(lambda customers, opening: seat(customers, opening, rng))

    def sent(self) -> np.ndarray:
        """The customers that each word's tables send to the root."""
        return np.bincount(self.word, self.tables, minlength=len(self.words)).astype(np.int64)

    def chances(self) -> np.ndarray:
        """The probability of each pair's word after the other."""
        return (self.customers - DISCOUNT * self.tables + self.share * self._above()) / self.all


_DEALT = "bucket long, pairs long, packed binary, chunk long, texts long, keys binary"
_SUMMED = "bucket long, place long, customers long, tables long"
_SCORED = "chunk long, texts long, keys binary, found long, sums binary, pair long, score double"
_ADDED = "key long, n_known long, base_score double, score double"


def _seated(number: int, pairs: np.ndarray, joined: pd.DataFrame, totals: _Totals, round_: int) -> Iterator[_Bucket]:
    """A bucket after each sweep of a round; its samples are the same on every run."""
    bucket = _Bucket(pairs, joined, totals)
    rng = np.random.default_rng([round_, number])
    yield bucket
    for _ in range(ROUNDS[round_]):
        bucket.sweep(rng)
        yield bucket


def _sum_up(round_: int, totals: _Totals):
    """The customers and tables that a bucket adds to each restaurant.

    The place of a restaurant is its word; the root's parts follow the frequent
    words: one for each of these, and one for all rare words.
    """

    def sum_up(rows: pd.DataFrame, joined: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["bucket"].iloc[0])
        *_, last = _seated(number, _pairs(rows), joined, totals, round_)
        add = lambda values: np.bincount(last.before, values, minlength=len(last.befores)).astype(np.int64)
        often, known = ~last.rare, len(totals.words)
        rare = last.root[last.rare].sum(axis=0)
        return pd.DataFrame(
            {
                "bucket": number,
                "place": np.concatenate([last.befores, known + last.words[often], [2 * known]]),
                "customers": np.concatenate([add(last.customers), last.sent()[often], rare[:1]]),
                "tables": np.concatenate([add(last.tables), np.zeros(often.sum(), np.int64), rare[1:]]),
            }
        )

    return sum_up


def _next_totals(sums: DataFrame, totals: _Totals, round_: int) -> _Totals:
    """The totals after a round; the tables of frequent words in the root are drawn here."""
    known = len(totals.words)
    found = np.zeros((2 * known + 1, 2), np.int64)
    each = sums.where("place >= 0").groupBy("place").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables"))
    place, *values = (column.to_numpy() for column in each.toArrow().columns)
    found[place.astype(np.int64)] = np.stack(values, axis=1)
    before, words, rare = found[:known], found[known:-1], found[-1]
    if ROUNDS[round_]:
        words[:, 1] = seat(words[:, 0], np.full(known, totals.opening), np.random.default_rng(round_))
    else:
        words[:, 1] = np.minimum(words[:, 0], 1)
    return _Totals(before, words, words.sum(axis=0) + rare, totals.vocabulary)


def _score(totals: _Totals, trained: int):
    """Sums over each text's pairs that aren't common, by chunk, and the logarithm for each common pair."""

    def score(rows: pd.DataFrame, joined: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")  # common pairs come first
        pairs = _pairs(rows)
        chance = 0.0
        for i, bucket in enumerate(_seated(int(rows["bucket"].iloc[0]), pairs, joined, totals, len(ROUNDS) - 1)):
            if i > ROUNDS[-1] - SAMPLES:
                chance += bucket.chances() / SAMPLES
        log = np.log10(chance)
        # A rare word has all its pairs here; frequent ones are counted with the texts.
        counts = np.bincount(bucket.word, bucket.customers, minlength=len(bucket.words))
        base = np.where(bucket.rare, np.log10((counts + 1) / (trained + totals.vocabulary + 1)), 0.0)
        seen = bucket.rare & (counts > 0)
        n_common = int(rows["pairs"][rows["texts"] == 0].sum())
        common, pair, text = np.unique(bucket.pair[:n_common]), bucket.pair[n_common:], pairs[3, n_common:]
        word = bucket.word[pair]
        rows = rows[rows["texts"] > 0]
        places, which = np.unique(text, return_inverse=True)
        add = lambda values: np.bincount(which, values, minlength=len(places))
        ends = np.cumsum(rows["texts"].to_numpy())
        chunk = np.searchsorted(ends, places, side="right")
        local = places - (ends - rows["texts"].to_numpy())[chunk]
        # Scores are sampled, so half their digits are enough.
        sums = np.stack([local, add(seen[word]), add(base[word]), add(log[pair]).astype(np.float32)])
        parts = np.split(sums, np.searchsorted(places, ends)[:-1], axis=1) if len(rows) else []
        sums = rows[["chunk", "texts", "keys"]].assign(
            found=[p.shape[1] for p in parts], sums=[_pack(p) for p in parts], pair=None, score=None
        )
        hashes = _pair_hash(bucket.words[bucket.word[common]], bucket.befores[bucket.before[common]])
        logs = pd.DataFrame({"pair": hashes.view(np.int64), "score": log[common]})
        found = pd.concat([x.astype({"pair": "Int64", "score": "Float64"}) for x in (sums, logs)])
        return found.astype({"chunk": "Int64", "texts": "Int64", "found": "Int64"})

    return score


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of a chunk's texts over all buckets."""
    sums = np.zeros((3, int(rows["texts"].iloc[0])))
    for packed, found in zip(rows["sums"], rows["found"]):
        place, *values = _unpack(packed, 4, found, np.float64)
        sums[:, place.astype(np.int64)] += values
    known, base, score = sums
    keys = np.frombuffer(rows["keys"].dropna().iloc[0], np.int64)
    return pd.DataFrame({"key": keys, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def _score_common(shared, trained: int, vocabulary: int):
    """Per text: its tokens, the sums over its frequent words, and the score of its common pairs."""

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        frequent, common, logs = shared.value
        base = np.log10((frequent.counts + 1) / (trained + vocabulary + 1))
        found = [np.zeros((0, 4))]
        for hashes, sizes in _chunks(texts):
            words, before = frequent.pairs(hashes)
            text = np.repeat(np.arange(len(sizes)), sizes)
            slots = common.slots(words, before)
            often, known = slots >= 0, words >= 0
            add = lambda which, values=None: np.bincount(text[which], values, minlength=len(sizes))
            found.append(np.stack([sizes, add(known), add(known, base[words[known]]), add(often, logs[slots[often]])], axis=1))
        found = pd.DataFrame(np.concatenate(found), columns=["n_tokens", "n_known", "base_score", "score"])
        return found.astype({"n_tokens": "int64", "n_known": "int64"})

    return score


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Adds the log10 probability of each text of ``docs`` under a model of the texts that ``trained`` selects.

    Tokens are the words of the whole text, runs without white space with A-Z read
    as a-z, and one end. New columns: n_tokens; n_known, those that occur in
    training texts; train_tokens, the tokens of these; base_score, the sum of
    log10((c + 1) / (N + V + 1)) with c a token's training count, N all and V distinct
    training tokens; and score, the model's. One word of the vocabulary stands for
    all unknown ones. Null and empty texts have only an end; a null in ``trained`` is
    false. Equal texts get equal scores and count each time in training. Other
    columns pass through; incoming columns with the new names are replaced.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    texts = docs.select(
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(trained, F.lit(False)).alias("trained"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
    )
    (
        texts.where("trained").select("text").mapInPandas(_count_words, "word long, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
        .write.parquet(f"{folder}/words")
    )
    words = spark.read.parquet(f"{folder}/words")
    n_trained, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    leading = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = _Frequent(*(leading[c].to_numpy().astype(np.int64).view(t) for c, t in (("word", np.uint64), ("n", np.int64))))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    sample = texts.where("trained").where(F.pmod("key", F.lit(size // SAMPLE_BYTES + 1)) == 0).select("text")
    pairs = (
        sample.mapInPandas(_count_pairs(spark.sparkContext.broadcast(frequent)), "pair long, n long")
        .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        .orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).select("pair").toArrow()
    )
    common = _Common(pairs["pair"].to_numpy()[::-1].astype(np.int64).view(np.uint64))

    buckets = int(size // BUCKET_BYTES) + 1
    files = min(buckets, MOST_FILES)
    table = f"seating_{uuid.uuid4().hex}"
    (
        texts.mapInPandas(_customers(spark.sparkContext.broadcast((frequent, common)), buckets), _DEALT)
        .repartition(files, "bucket")
        .write.option("path", f"{folder}/customers").bucketBy(files, "bucket").saveAsTable(table)
    )
    try:
        dealt = spark.table(table)
        known = len(frequent.words)
        totals = _Totals(np.zeros((known, 2), np.int64), np.zeros((known, 2), np.int64), np.zeros(2, np.int64), vocabulary)
        joined = spark.createDataFrame([], _SUMMED)
        for i in range(len(ROUNDS) - 1):
            (
                dealt.select("bucket", "pairs", "packed", "texts").groupBy("bucket").cogroup(joined.groupBy("bucket"))
                .applyInPandas(_sum_up(i, totals), _SUMMED)
                .write.parquet(f"{folder}/totals-{i}")
            )
            sums = spark.read.parquet(f"{folder}/totals-{i}")
            totals = _next_totals(sums, totals, i)
            everywhere = Window.partitionBy("place")
            joined = sums.where("place < 0").select(
                "bucket", "place", *[F.sum(c).over(everywhere).alias(c) for c in ("customers", "tables")]
            )
        (
            dealt.groupBy("bucket").cogroup(joined.groupBy("bucket"))
            .applyInPandas(_score(totals, n_trained), _SCORED)
            .write.parquet(f"{folder}/scored")
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    scored = spark.read.parquet(f"{folder}/scored")
    found = scored.where("pair IS NOT NULL").select("pair", "score").toArrow()
    logs = np.zeros(1 << SLOT_BITS, np.float32)
    logs[_slots(found["pair"].to_numpy().astype(np.int64).view(np.uint64))] = found["score"].to_numpy()
    shared = spark.sparkContext.broadcast((frequent, common, logs))

    sums = ["n_known", "base_score", "score"]
    parts = scored.where("chunk IS NOT NULL").select("chunk", "texts", "keys", "found", "sums")
    added = parts.groupBy("chunk").applyInPandas(_add_up, _ADDED)
    # Copies of a text have the same sums.
    each = added.groupBy(F.col("key").alias("_key")).agg(*[F.max(c).alias(f"_{c}") for c in sums])
    text = F.coalesce("text", F.lit(""))
    found = docs.drop(*new).withColumns({"_key": F.xxhash64(text), "_found": _score_common(shared, n_trained, vocabulary)(text)})
    total = lambda c: F.col(f"_found.{c}") + F.coalesce(f"_{c}", F.lit(0))
    return found.join(each, "_key", "left").select(
        *[c for c in docs.columns if c not in new],
        F.col("_found.n_tokens").alias("n_tokens"),
        total("n_known").cast("long").alias("n_known"),
        F.lit(n_trained).cast("long").alias("train_tokens"),
        total("base_score").alias("base_score"),
        total("score").alias("score"),
    )
