"""Connected components against union-find."""

from __future__ import annotations

import random

import pytest

from cardlake.operators.components import connected_components


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in list(parent)}


def random_edges():
    rng = random.Random(3)
    return [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(1, 1), (None, 4), (7, None)]


@pytest.mark.parametrize("edges", [
    [],
    random_edges(),
    [(i, i - 1) for i in range(1, 5000)],
    [(5000 - i, 5001 - i) for i in range(1, 112)] + [(9000, 9001)],
    [(i, 100000) for i in range(3000)],
], ids=["none", "random", "long chain", "falling chain", "star"])
def test_components(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == expected(edges)
