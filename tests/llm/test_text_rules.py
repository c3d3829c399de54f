"""Secrets, quality rules, repeated lines and benchmark search against plain-Python versions.

All rows, credentials included, are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest

from airshed.llm import decontaminate, line_runs, secrets, target_ratio

SCHEMA = "doc_id long, text string, source string, blob string, n_words string, n_lines string"
KEY = "AKIA" + "ABCDEFGH12345678"


def _docs(spark, texts):
    """Documents with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def _random_texts(n=60, seed=3):
    rng = random.Random(seed)
    lines = [" ".join(rng.choice(["Ab", "cd,", "é", "FG", "hij", "klm#"]) for _ in range(rng.randint(0, 14))) for _ in range(25)]
    texts = ["\n".join(rng.choice(lines) + rng.choice(["", " ", "\r"]) for _ in range(rng.randint(1, 12))) for _ in range(n)]
    return [*texts, None, "", "\n", "  \t", texts[0], texts[0], " ".join(["long word é"] * 30_000)]


def test_secret_places(spark, tmp_path):
    texts = [
        f"é token = 'abcdefgh1' {KEY} and " + "0a" * 20,
        "Token=short secret: 12345678 PASSWORD = \"aaaaaaaaaa\"",
        "token=secret: abcdefghij",
        "deadbeef" * 3,
        None,
        "",
    ]
    texts.append(texts[0])
    found = secrets.find_secrets(_docs(spark, texts), str(tmp_path / "ledger"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    rules = {r.kind: r for r in secrets.RULES[:3]}
    want = {
        i: sorted(
            ((m.start(), place, kind, m.end())
            for place, (kind, rule) in enumerate(rules.items())
            for m in re.finditer(rule.pattern, t or "")
            if len(m.group(rule.group)) >= rule.least)
        )
        for i, t in enumerate(texts)
    }
    assert got == {i: [(k, s, e) for s, _, k, e in spans] for i, spans in want.items()}
    assert len(got[0]) == 3 and len(got[1]) == 2 and not got[2]


def test_ledger_scans_each_content_and_rule_once(spark, tmp_path):
    ledger, rules = str(tmp_path / "ledger"), secrets.RULES[:2]
    docs = _docs(spark, [f"x {KEY}", "nothing", f"x {KEY}"])
    secrets.find_secrets(docs, ledger, rules)
    scans = lambda: spark.read.parquet(f"{ledger}/scans").collect()
    assert len(scans()) == 2
    again = secrets.find_secrets(docs.union(_docs(spark, ["new"])), ledger, rules).collect()
    assert len(scans()) == 3 and sum(len(r.spans) for r in again) == 2
    secrets.find_secrets(docs, ledger, secrets.RULES[:3])
    assert [r.rules for r in scans()].count(["hex:1"]) == 2


def test_ledger_after_rules_change(spark, tmp_path):
    docs = _docs(spark, ["id " + "ab12" * 8, "AKIA" + "Z" * 12])  # made up for the test
    ledger, (access, long_hex) = str(tmp_path / "ledger"), secrets.RULES[1:3]
    found = lambda *rules: [
        [(s.kind, s.rank) for s in r.spans] for r in secrets.find_secrets(docs, ledger, rules).orderBy("doc_id").collect()
    ]
    assert found(access, long_hex) == [[("hex", 1)], [("access", 0)]]
    assert found(long_hex, access) == [[("hex", 0)], [("access", 1)]]
    stricter = secrets.Rule("hex", "[0-9a-f]{40,}", 40, version=2)
    assert found(access, stricter) == [[], [("access", 0)]]
    assert found(access, long_hex) == [[("hex", 1)], [("access", 0)]]


def test_quality_measures(spark):
    texts = _random_texts()
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in target_ratio.quality_rules(docs, docs.where("doc_id < 20")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        hit = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)),
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_trusted_text_decides(spark):
    rng = random.Random(1)
    text = lambda words: " ".join(rng.choice(words) for _ in range(200))
    good, bad = [f"w{i}" for i in range(50)], [f"z{i}" for i in range(50)]
    docs = _docs(spark, [text(good) for _ in range(20)] + [text(bad) for _ in range(10)])
    got = target_ratio.quality_rules(docs, docs.where("doc_id < 10")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(20))


def _drop_lines(texts, least_docs, least_chars):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= least_chars and len(holders[k]) >= least_docs and i != max(holders[k])
    return {i: None if t is None else "\n".join(x for x in t.split("\n") if not gone(i, key(x))) for i, t in enumerate(texts)}


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines(spark, tmp_path, batches):
    texts = _random_texts()
    kept = line_runs.drop_repeated_lines(_docs(spark, texts), str(tmp_path / "lines"), 3, 20, batches)
    rows = kept.collect()
    assert {r.doc_id: r.text for r in rows} == _drop_lines(texts, 3, 20)
    assert all(r.n_lines == len((texts[r.doc_id] or "").split("\n")) for r in rows)
    stored = line_runs.LineRuns.open(spark, str(tmp_path / "lines" / "runs"))
    assert sum(map(len, stored.levels)) >= 1 and (batches == 1) == (len(stored.levels) == 1)


def test_benchmark_search(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("ab cd ef é1".split())
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([12, 10, 15, 3, 1, 11])] + [(9, None), (10, "..."), (None, "ab cd")]
    texts = ["-".join(word().upper() for _ in range(rng.randint(0, 80))) for _ in range(80)]
    texts += [f"x {t}, y" for _, t in items if t] + [None, "", "?!"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_benchmark_text(_docs(spark, texts), benchmark, block_chars=40).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    for i, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item, t in items[:-1]:  # the last has no id
            own = words_of(t)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        assert (got[i].n_words, got[i].hit_places, got[i].hit_items) == (len(words), sorted(hit), sorted(found))


def test_empty_tables(spark, tmp_path):
    none = _docs(spark, ["x"]).where("false")
    benchmark = none.selectExpr("doc_id AS item_id", "text")
    assert secrets.find_secrets(none, str(tmp_path / "a")).count() == 0
    assert target_ratio.quality_rules(none, none).count() == 0
    assert line_runs.drop_repeated_lines(none, str(tmp_path / "b")).count() == 0
    assert decontaminate.find_benchmark_text(none, benchmark).count() == 0
    assert decontaminate.find_benchmark_text(_docs(spark, ["x"]), benchmark).first().hit_places == []
