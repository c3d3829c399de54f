"""Benchmark passages in documents by Wu-Manber search over words.

The windows of all benchmark items are searched for at once. For windows of m
words, a table keyed by word pairs says how far the search may jump: a pair that
ends no window lets it skip up to m - 1 words. Where no jump is possible, the
pair selects the windows that end with it, and a direct comparison decides.
Windows of different lengths have tables of their own.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of digits, ASCII letters and any other character beyond ASCII.
_LETTERS = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()
)
# Characters of benchmark text whose tables one pass over the documents holds in memory.
BLOCK_CHARS = 16_000_000

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("places", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def plain_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split() if text else []


class Patterns:
    """Search tables for the windows of benchmark items, given as (item id, text)."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        of_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = plain_words(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                of_length[size][tuple(words[i : i + size])].add(item)
        self.tables = []
        for size, windows in of_length.items():
            block = min(2, size)
            shift: dict[tuple, int] = {}
            ending = defaultdict(set)
            for w in windows:
                for end in range(block, size + 1):
                    key = w[end - block : end]
                    shift[key] = min(shift.get(key, size), size - end)
                ending[w[-block:]].add(w)
            self.tables.append((size, block, shift, ending, windows))

    def search(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Places of the words inside any window's occurrence, and the items with one."""
        hit, items = set(), set()
        for size, block, shift, ending, windows in self.tables:
            end, jump = size, size - block + 1
            while end <= len(words):
                key = tuple(words[end - block : end])
                step = shift.get(key, jump)
                if step:
                    end += step
                    continue
                here = tuple(words[end - size : end])
                if here in ending[key]:
                    hit.update(range(end - size, end))
                    items |= windows[here]
                end += 1
        return sorted(hit), sorted(items)


def _search_column(spark, items: list[tuple[str, str]], window: int):
    """A column function of the text. Tables are built once in each worker process."""
    shared = spark.sparkContext.broadcast(json.dumps(items))
    built: dict[int, Patterns] = {}

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        if 0 not in built:
            built[0] = Patterns(json.loads(shared.value), window)
        rows = []
        for text in texts:
            words = plain_words(text)
            rows.append((len(words), *built[0].search(words)))
        return pd.DataFrame(rows, columns=HITS.names)

    return search


def _blocks(benchmark: DataFrame, chars: int):
    """The benchmark's items in lists of bounded length; one list is in memory at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` plus n_words, ``hit_places`` and ``hit_items``.

    ``benchmark`` has item_id and text. A window is ``window`` consecutive words
    of an item; a shorter item is one window. hit_places lists the words of the
    document (from 0) that lie in any occurrence of a window, hit_items the items
    whose windows occur, as strings in order. Null and wordless texts have no
    words and hit nothing, and items without an id are left out. Equal items are all listed. Other columns pass through;
    incoming columns with the three names are replaced.

    The benchmark is searched in blocks of ``block_chars`` characters, so the
    tables stay bounded however large it grows; each block adds one column pass.
    """
    found = docs.drop("n_words", "hit_places", "hit_items")
    names = []
    for i, block in enumerate(_blocks(benchmark, block_chars)):
        names.append(f"_hits_{i}")
        found = found.withColumn(names[-1], _search_column(docs.sparkSession, block, window)("text"))
    merged = lambda field: F.array_sort(F.array_distinct(F.concat(*[F.col(n)[field] for n in names])))
    return found.withColumns(
        {
            "n_words": F.col(names[0])["n_words"],
            "hit_places": merged("places"),
            "hit_items": merged("items"),
        }
    ).drop(*names)
