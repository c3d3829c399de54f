"""Near-duplicates, shared passages, models, mixing and page texts on small invented rows."""

import random
from collections import Counter

import numpy as np

from airshed.llm import language, main_text, mixing, near_duplicates, quality_model, repeats
from airshed.llm.words import PIECE, word_hashes

SCHEMA = "doc_id long, text string, lang string, score string, size string, node string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, t, lang in rows], SCHEMA)


def _text(rng, n, words=None):
    return " ".join(rng.choice(words) if words else f"w{rng.randrange(5000)}" for _ in range(n))


def test_word_hashes_of_long_texts():
    words = [f"W{i % 997}" for i in range(400_000)]
    got = word_hashes(" \n".join(words))
    assert len(" \n".join(words)) > PIECE and len(got) == len(words)
    assert (got[:997] == got[997:1994]).all() and got[5] == word_hashes("w5")[0]
    assert len(word_hashes(None)) == len(word_hashes(" \t")) == 0


def _near_copies(rng):
    texts = []
    for n in (3, 4, 5, 6, 8, 30, 60, 120, 400):
        text = _text(rng, n).split()
        for _ in range(12):
            texts.append(" ".join(text))
            if rng.random() < 0.7:
                text = text[:]
                text[rng.randrange(len(text))] = f"new{rng.randrange(9)}"
    return texts + [None, "", "  ", "one", "ONE", texts[0]]


def test_near_duplicate_groups(spark):
    texts = _near_copies(random.Random(8))
    rows = [(i * 3 + 1, t, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(_docs(spark, [*rows, (None, "one", None)]), 4, 80).collect()}
    sets = {i: set(near_duplicates.shingle_set(t, 4).tolist()) for i, t, _ in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    assert {i: got[i].component_id for i in sets} == {i: find(i) for i in sets}
    assert all(got[i].kept == (find(i) == i) and got[i].n_shingles == len(s) for i, s in sets.items())
    assert got[None].component_id is None and got[None].kept


def test_copies_that_are_near_only_to_their_original(spark):
    """Each copy changes its own words, so copies are linked by the original alone."""
    rng = random.Random(4)
    original = _text(rng, 400).split()
    texts = []
    for _ in range(60):
        copy = original[:]
        for at in rng.sample(range(5, 395), 9):
            copy[at] = f"own{rng.random()}"
        texts.append(" ".join(copy))
    # The original's hashed id lies in the middle, so no bucket begins with it as a hub.
    middle = sorted(spark.range(61).selectExpr("xxhash64(0, id)", "id").collect())[30][1]
    texts.insert(middle, " ".join(original))
    first, second = (set(near_duplicates.shingle_set(t, 4).tolist()) for t in [t for i, t in enumerate(texts) if i != middle][:2])
    assert 100 * len(first & second) < 80 * len(first | second)
    found = near_duplicates.near_duplicates(_docs(spark, [(i, t, None) for i, t in enumerate(texts)]), 4, 80)
    assert {r.component_id for r in found.collect()} == {0}


def test_near_copies_among_texts_from_one_template(spark):
    """All texts share 73 % of their shingles, pairs 84 %: only the pairs are near-duplicates."""
    rng = random.Random(8)
    form = _text(rng, 204)
    rows = []
    for pair in range(600):
        common = " ".join(f"c{pair}x{i}" for i in range(16))
        rows += [(2 * pair + k, " ".join([form, common, *(f"o{pair}x{k}x{i}" for i in range(21))]), None) for k in (0, 1)]
    sets = [near_duplicates.shingle_set(t, 5) for _, t, _ in rows]
    near = lambda a, b: len(np.intersect1d(sets[a], sets[b])) / len(np.union1d(sets[a], sets[b]))
    assert near(0, 1) > 0.82 and near(0, 2) < 0.76
    found = near_duplicates.near_duplicates(_docs(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(rows))}


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 150_000)
    test_near_copies_among_texts_from_one_template(spark)


def test_shared_passages(spark):
    rng = random.Random(5)
    shared, short = _text(rng, 70), _text(rng, 40)
    rows = [(i, _text(rng, 100), None) for i in range(30)]
    rows += [(100 + i, f"{_text(rng, 10 * i)} {shared} {_text(rng, 30)}", None) for i in range(5)]
    rows += [(200 + i, f"{_text(rng, 60)} {short} {_text(rng, 60)}", None) for i in range(3)]
    twice = _text(rng, 60)
    rows += [(300, f"{twice} a {twice}", None), (301, None, None), (302, "", None), (None, shared, None)]
    got = {r.doc_id: r for r in repeats.repeated_passages(_docs(spark, rows)).collect()}
    assert set(got) == {100 + i for i in range(5)}
    for i in range(5):
        assert [(s.start, s.end) for s in got[100 + i].passages] == [(10 * i, 10 * i + 70)] and got[100 + i].n_repeated == 70


def test_shared_passages_around_a_frequent_phrase(spark):
    rng = random.Random(6)
    phrase = _text(rng, 45)
    rows = [(1000 + i, f"{_text(rng, 20)} {phrase} {_text(rng, 40)}", None) for i in range(300)]
    for pair in range(60):
        shared = f"{_text(rng, 8)} {phrase} {_text(rng, 7)}"
        rows += [(2 * pair + k, f"{_text(rng, 30)} {shared} {_text(rng, 30)}", None) for k in (0, 1)]
    got = {r.doc_id: r for r in repeats.repeated_passages(_docs(spark, rows)).collect()}
    assert set(got) == set(range(120))
    assert all([(s.start, s.end) for s in r.passages] == [(30, 90)] for r in got.values())


def test_languages(spark):
    rng = random.Random(6)
    spoken = {"aa": "the of and with from this".split(), "bb": "der die und mit von ist".split()}
    rows = [(i, _text(rng, rng.randint(5, 80), spoken[k]), k) for i, k in enumerate(["aa", "bb"] * 40)]
    model = language.fit_languages(_docs(spark, [*rows, (900, None, "aa"), (901, "text", None)]))
    tests = [(i + 1000, _text(rng, 20, spoken[k]), k) for i, k in enumerate(["aa", "bb"] * 20)]
    odd = [(1, None, None), (2, "12 !?", None), (3, "жук шёл по лесу и пел " * 30, None)]
    got = {r.doc_id: r for r in language.identify_languages(_docs(spark, tests + odd), model).collect()}
    assert all(got[i].lang_pred == k and got[i].accepted and 0 <= got[i].score <= 1 for i, _, k in tests)
    assert got[1].lang_pred == got[2].lang_pred == "und" and not any(got[i].accepted for i in (1, 2, 3))


def test_quality_model(spark):
    rng = random.Random(7)
    rows = [(i, _text(rng, 80) if i % 3 else "BUY!! " * rng.randint(20, 90), None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = _docs(spark, [*rows, (900, None, None), (901, "", None)])
    scored = {r.doc_id: r.score for r in quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)) and 0 <= scored[900] == scored[901] <= 1
    assert quality_model.fit_quality(docs, labels.where("false")) is None


def test_pair_tables_learn_an_interaction():
    values = np.random.default_rng(1).random((3000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_model.QualityModel().fit(values[:2000], labels[:2000])
    assert ((model.predict(values[2000:]) > 0.5) == labels[2000:]).mean() > 0.9


def test_target_sizes():
    assert mixing.target_sizes([100, 100, 100], [3, 1, 2], 450, 2) == [200, 250 / 3, 500 / 3]
    assert mixing.target_sizes([0, 10], [3, 1], 15, 2) == [0, 15]


def test_mix(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), int(rng.lognormvariate(5, 1))) for i in range(2000)] + [(5000, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    planned = mixing.plan_mix(docs, lambda i: (3, 1, 2)[i % 3], shards=4)
    got = planned.collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
        assert len(r.shards) <= 2
    assert len(got) == len(rows) and abs(sum(target.values()) - 1.5 * sum(z for *_, z in rows)) < 1
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert sorted(planned.repartition(7).collect(), key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)
    copies = mixing.mix(planned).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in copies]
    assert len(sizes) == 4 and sum(sizes) == sum(taken.values()) and max(sizes) < 1.3 * min(sizes)
    assert mixing.plan_mix(docs.where("false"), lambda i: 1).count() == 0


def test_splitting_tree_is_exact():
    quotas = np.array([5, 0, 100, 23])
    dealt = mixing.split_blocks(quotas, 5, np.random.default_rng(0))
    assert (dealt.sum(axis=0) == quotas).all() and set(dealt.sum(axis=1)) <= {25, 26}


PAGE = """<html><head><title>No</title><script>var a="</p>no";</script></head><body>
<nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Title &amp; more</h1><p>First  line<br>goes
on.<p>Second <b>one</b>.</article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>Nice post.</p></div></section>
<footer>&copy; Someone</footer></body></html>"""


def test_hidden_elements_without_end_tags():
    texts = lambda html: [t for _, t in sorted(b for n in main_text.page_nodes(html) for b in n.blocks)]
    assert texts("<html><head><title>A <b>t</b></title><meta charset=utf-8><body><p>One<p>Two") == ["One", "Two"]
    assert texts("<head><title>T</title><style>p{}</style><p>One</p>") == ["One"]
    assert texts("<div><button>Menu</div><p>One</p>") == ["One"]
    assert texts("<button>Menu<p>One</p><button>More<div>Two</div>") == ["One", "Two"]
    assert texts("<div><option>A<option>B</div><p>One</p>") == ["One"]
    assert texts("<option>A<p>One</p><script>x</script><p>Two</p>") == ["One", "Two"]
    assert texts("<p>One</p><button><div>Menu</div> more</button><p>Two</p>") == ["One", "Two"]
    assert texts("<select><option>A<option>B</select><p>One</p>") == ["One"]


def test_page_text(spark):
    rng = random.Random(3)
    sentences = [_text(rng, rng.randint(2, 25)).capitalize() + "." for _ in range(300)]
    trees = main_text.fit_layouts(sentences)
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<<p></b>", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, trees).collect()}
    assert got[1] == "Title & more\nFirst line goes on.\nSecond one." and got[2] == got[3] == ""
    layout, exact = main_text.Layout(sentences, 77), 0
    for _ in range(100):
        nodes, marked = main_text.marked_nodes(layout.page())
        want = "\n".join(t for _, t in sorted(b for n in nodes if id(n) in marked for b in n.blocks))
        exact += main_text.texts_of([nodes], trees) == [want]
    assert exact >= 85


def test_empty_tables(spark):
    none = _docs(spark, []).drop("size")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert language.identify_languages(none, language.fit_languages(none)).count() == 0
    assert quality_model.score_quality(none, None).count() == 0


def test_plain_and_deep_pages():
    words = "river stone winter garden letter window market silver".split()
    rng = random.Random(2)
    trees = main_text.fit_layouts([" ".join(rng.choices(words, k=rng.randint(4, 15))).capitalize() + "." for _ in range(300)])
    text = lambda html: main_text.texts_of([main_text.page_nodes(html)], trees)[0]
    assert text("<p>A lone paragraph of plain words.</p>") == "A lone paragraph of plain words."
    assert text("no element at all") == "no element at all"
    n = 50_000  # never closed, with as many end tags that close nothing
    nodes = main_text.page_nodes("<div>" * n + "</section></p>" * n + "deep")
    assert len(nodes) == n + 1 and nodes[-1].blocks == [(0, "deep")]
