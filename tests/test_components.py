"""Connected components against a plain union-find, and on a long chain."""

import random
import time

from airshed.operators.catalog import colocated_location_groups
from airshed.operators.components import connected_components


def _union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_random_links(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    found = connected_components(spark.createDataFrame(links + [(None, 3), (7, 7)], "a long, b long"))
    want = {x: c for x, c in _union_find(links).items() if x != c}
    assert {r.node: r.component for r in found.collect()} == want
    assert found.count() == len(want)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_chain_of_sites_with_ids_rising_from_both_ends(spark):
    """400 sites: each shares its name with one neighbour and its place with the other."""
    n = 400
    ids = [2 * i + 1 if i < n // 2 else 2 * (n - i) for i in range(n)]
    rows = [
        (ids[i], f"name {i // 2}", float((i + 1) // 2), 0.0, None) for i in range(n)
    ]
    sites = spark.createDataFrame(
        rows, "location_id long, name string, latitude double, longitude double, fetched_at timestamp"
    )
    began = time.monotonic()
    got = colocated_location_groups(sites).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(1, n)} and len(got) == n
    assert time.monotonic() - began < 60
