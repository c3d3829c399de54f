"""Each stage of the corpus pipeline on small invented rows with odd values and clashing columns."""

import random

import corpus_pipeline as pipeline
import pytest

CLASHING = (
    "score accepted lang_pred n_lines n_dropped blob n_words hit_places hit_items size source_size target shards "
    "copy kept component_id n_shingles _id _hash"
).split()
SHARED = "this line stands in many of the documents"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = " ".join(f"bench{i}" for i in range(12))
    spark.createDataFrame([(1, item), (None, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows():
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in "lmnr"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [f"{text(60)}\n{SHARED if i < 5 else text(9)}\n{text(30)}" for i in range(20)] + [text(40_000)]
    texts += [texts[7], texts[8] + " one more", "b " + " ".join(f"bench{i}" for i in range(12)), None, "", "123 ..."]
    return [(i, t, "en", f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]


def _docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, *[f"{c} of {r[0]}" for c in CLASHING]) for r in rows], schema)


def _texts(found, columns):
    """Texts by id, after checking that the other columns are untouched."""
    assert found.columns == columns
    rows = found.collect()
    for r in rows:
        assert [r[c] for c in CLASHING] == [f"{c} of {r.doc_id}" for c in CLASHING]
    return {r.doc_id: r.text for r in rows}, len(rows)


def test_stages(spark, folder):
    rows = _rows()
    docs = _docs(spark, [*rows, rows[3]])  # one row twice
    texts, columns = {i: t for i, t, *_ in rows}, docs.columns
    run = lambda stage: _texts(stage(spark, docs, folder), columns)

    kept, n = run(pipeline.known_language)
    assert set(kept) == set(range(24)) and n == 25 and all(kept[i] == texts[i] for i in kept)

    kept, n = run(pipeline.without_repeated_lines)
    assert n == len(rows) + 1 and [i for i in range(20) if SHARED in kept[i]] == [4]
    assert {i: kept[i] for i in range(9, 21)} == {i: texts[i] for i in range(9, 21)} and kept[24] is None

    kept, n = run(pipeline.without_near_duplicates)
    assert set(texts) - set(kept) == {21, 22} and n == len(rows) - 2

    kept, n = run(pipeline.without_benchmarks)
    assert set(texts) - set(kept) == {23} and n == len(rows)


def test_mix(spark, folder):
    docs = _docs(spark, _rows()).withColumnRenamed("_id", "shard")
    found = pipeline.weighted_mix(spark, docs, folder)
    assert found.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    rows = found.collect()
    assert {r.shard for r in rows} == {0} and all(r.score == f"score of {r.doc_id}" for r in rows)
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    assert words(docs.collect()) < words(rows) <= 2 * words(docs.collect())


def test_empty_tables(spark, folder):
    docs = _docs(spark, _rows()).where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
