"""Phrases, ranked search and language-model scores against brute force, on small invented rows."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from airshed.llm import phrases, pitman_yor, ranked_search

ODD = [None, "", " \t\n", "...", "É é ñ", "A", "it's", "x" * 5000]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _texts(rng, n):
    words = ["red", "Red", "fox", "den", "old", "über", "it's", "a1", "_x", "fox,", "den.", "old\n"]
    return [" ".join(rng.choices(words, range(1, 13), k=rng.randrange(1, 60))) for _ in range(n)]


def _brute_phrases(rows, least, top):
    count, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {p: a for p, a in count.items() if len(p[1]) > 1 and a >= least}
    held = {(g, q) for (g, p), a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= count[g, q]}
    ranked = {}
    for (lang, p), a in found.items():
        if (lang, p) not in held:
            cuts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((1_000_000 * a * a // (left * right), i) for i, (left, right) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *cuts[k]))
    return {
        (lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
        for lang, rows in ranked.items()
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])
    }


def test_phrases(spark):
    rng = random.Random(5)
    rows = [(t, rng.choice(["en", "de", None]), 1) for t in _texts(rng, 150) + ODD] * 2
    rows += [("one long fixed phrase of many words, it's old", "fr", 2)] * 12
    docs = spark.createDataFrame(rows, "text string, lang string, n int")
    got = {tuple(r) for r in phrases.mine_phrases(docs, top=25).collect()}
    assert got == _brute_phrases([r[:2] for r in rows], 10, 25)
    assert len(phrases.mine_phrases(docs, top=None).collect()) == len(_brute_phrases([r[:2] for r in rows], 10, 10**9))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_phrase_of_a_text_longer_than_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 100)
    rows = [("a b c " * 400, "en"), ("a b", "en"), ("a b. b c", "en")]
    got = {tuple(r) for r in phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string")).collect()}
    assert got == _brute_phrases(rows, 10, 2000)


def _brute_search(docs, items, top):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(i, Counter(term.findall(_lower(t)))) for i, t in docs]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    terms, holders = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = []
    for item, text in items:
        wanted, found = Counter(term.findall(_lower(text))), []
        for i, c, n in docs:
            m = 75 + 25 * n * len(docs) // terms
            score = sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in wanted.items() if t in c)
            found += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_ranked_search(spark, monkeypatch):
    rng = random.Random(6)
    texts = _texts(rng, 300) + ODD
    docs = [(i, t + f" rare{i % 40}" if t else t) for i, t in enumerate(texts + texts[:30])]
    items = list(enumerate([f"{t} rare{rng.randrange(50)}" for t in _texts(rng, 25)] + ODD + ["red red red", "nowhere"]))
    rows = spark.createDataFrame([(*r, "x") for r in docs] + [(None, "red", "x")], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    want = _brute_search(docs, items, 20)
    assert sorted(tuple(r) for r in ranked_search.search_ranked(rows, asked).collect()) == want
    monkeypatch.setattr(ranked_search, "CELLS", 500)  # several blocks of items
    assert sorted(tuple(r) for r in ranked_search.search_ranked(rows, asked).collect()) == want
    assert ranked_search.search_ranked(rows.limit(0), asked).count() == 0
    assert ranked_search.search_ranked(rows, asked.limit(0)).count() == 0


def test_bounds_leave_out_no_pair():
    rng = np.random.default_rng(3)
    items, docs = rng.integers(0, 9, (70, 12)), rng.integers(0, 9, (300, 12)) * (rng.random((300, 12)) < 0.3)
    weakest = rng.integers(0, 200, 70)
    item, doc, score = ranked_search._search(ranked_search._levels(items), ranked_search._levels(docs), weakest)
    exact = docs @ items.T
    want = {(i, d, exact[d, i]) for d in range(300) for i in range(70) if exact[d, i] > 0 and exact[d, i] >= weakest[i]}
    assert set(zip(item.tolist(), doc.tolist(), score.tolist())) == want


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "FREQUENT_WORDS", 6)
    rng = random.Random(7)
    texts = [t + f" w{rng.randrange(90)}" for t in _texts(rng, 400)] + ODD
    texts += texts[:20]
    rows = [(i, t, i % 4 > 0, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string, key string")
    got = {r.doc_id: r for r in pitman_yor.score_texts(docs, F.col("learn")).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", _lower(t)) + [" "] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total, held_out = sum(count.values()), [0.0, 0.0]
    for i, words in enumerate(tokens):
        r = got[i]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.key) == (len(words), sum(w in count for w in words), total, "y")
        assert math.isclose(r.base_score, base) and r.score < 0
        if i % 4 == 0:
            held_out = [held_out[0] + base, held_out[1] + r.score]
    assert held_out[1] > held_out[0]  # likelier than by counts alone
    assert math.isclose(got[0].score, got[len(texts) - 20].score)
    none = pitman_yor.score_texts(docs.limit(3), F.lit(None).cast("boolean")).collect()
    assert [(r.n_known, r.train_tokens) for r in none] == [(0, 0)] * 3
    assert pitman_yor.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_every_preceding_word_has_a_context(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "FREQUENT_WORDS", 300)
    # 600 words with the same last letter, each always followed by the same word.
    learned = [(-1, f"k{i}x v{i}") for i in range(600) for _ in range(4)]
    asked = [(i, f"k{i}x v{i}") for i in range(600)] + [(1000 + i, f"k{i}x v{(i + 1) % 600}") for i in range(600)]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string")
    scored = pitman_yor.score_texts(docs, F.col("doc_id") < 0).where("doc_id >= 0")
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all(got[i] > got[1000 + i] + 1 for i in range(600))


def test_pairs_of_words_are_stored_packed(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(pitman_yor, "run_folder", lambda *_: str(tmp_path / "run"))
    monkeypatch.setattr(pitman_yor, "BUCKET_BYTES", 1 << 18)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 3000, 400)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert pitman_yor.score_texts(docs, F.col("doc_id") % 5 > 0).where("score < 0").count() == 500
    # Neither a row for each pair nor one for each text and bucket.
    stored = lambda name: spark.read.parquet(str(tmp_path / "run" / name))
    assert stored("customers").count() < 500
    assert stored("scored").where("pair IS NULL").count() < 500


def test_number_of_tables():
    rng = np.random.default_rng(1)
    d, a, customers = pitman_yor.DISCOUNT, 0.8, 5
    # Weights of all ways to seat the customers one after another.
    ways = {1: 1.0}
    for n in range(1, customers):
        ways = {t: ways.get(t, 0) * (n - d * t) + ways.get(t - 1, 0) * a for t in range(1, n + 2)}
    drawn = np.bincount(pitman_yor.seat(np.full(40_000, customers), np.full(40_000, a), rng), minlength=customers + 1)
    want = np.array([ways.get(t, 0) for t in range(customers + 1)]) / sum(ways.values())
    assert np.abs(drawn / 40_000 - want).max() < 0.01
    many = pitman_yor.seat(np.array([0, 1, 10**6]), np.array([1.0, 1.0, 50.0]), rng)
    assert many[:2].tolist() == [0, 1] and 64 < many[2] < 10**6
