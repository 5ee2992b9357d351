"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cardlake.llm import near_duplicates
from cardlake.llm.near_duplicates import near_duplicate_groups, overlaps


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def brute_force(rows, percent=75):
    sets = {}
    for doc_id, text in rows:
        sets[doc_id] = shingles(text)
    label = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((i, len(s), label[i]) for i, s in sets.items())


def sample_rows():
    rng = random.Random(11)
    text = lambda n: [rng.choice(["ü", "The", "oF"]) + str(rng.randrange(4000)) for _ in range(n)]
    rows, shared = [], text(70)
    for group in range(12):
        base = text(rng.choice([6, 20, 80, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.randrange(1 + len(own) // 20)):
                own[rng.randrange(len(own))] = "edited" + str(rng.randrange(9000))
            rows.append(" ".join(own))
    rows += [" ".join(shared + text(n)) for n in (0, 1, 4, 9, 12, 15, 18, 22, 30, 60, 60)]
    rows += ["one two", "One  TWO\n", "one two three", None, "", " \t", None, "word " * 50, "word " * 5, "ÀB c", "àb c"]
    order = list(enumerate(rows))
    rng.shuffle(order)
    return order


@pytest.mark.parametrize("block", [1024, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, content int, node string")
    got = near_duplicate_groups(docs.repartition(4)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = "a text that is here three times over"
    docs = spark.createDataFrame([(4, text), (4, text), (2, text.upper()), (None, text)], "doc_id long, text string")
    assert sorted(map(str, near_duplicate_groups(docs).select("doc_id", "component_id").collect())) == sorted(map(str, [
        "Row(doc_id=4, component_id=2)", "Row(doc_id=4, component_id=2)", "Row(doc_id=2, component_id=2)",
        "Row(doc_id=None, component_id=None)"]))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_overlaps_across_column_parts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 30000, 6000).astype(np.uint64)) for _ in range(5)]
    got = overlaps(sets[:2], sets[2:])
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets[2:]] for a in sets[:2]]
