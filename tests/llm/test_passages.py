"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cardlake.llm.passages import remove_repeated_passages


def brute_force(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, split):
        gone = {j for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def sample_rows(window):
    rng = random.Random(window)
    word = lambda: rng.choice(["ä", "the", "of", "x"]) + str(rng.randrange(3000))
    text = lambda n: [word() for _ in range(n)]
    shared, other = text(2 * window), text(window)
    rows = [(i, " ".join(text(rng.randrange(90)) + shared[rng.randrange(9):] + text(rng.randrange(60))))
            for i in range(40)]
    rows += [(100, " ".join(other)), (101, "\t".join(text(5) + other[1:])), (102, "\n \v".join(other) + "\r"),
             (103, "same " * 3 * window), (104, "once " * (window + 1)), (105, "a b " * window),
             (106, None), (107, ""), (108, " \n"), (None, " ".join(other[:-1])), (109, "   "),
             (110, " ".join(text(30000) + shared)), (7, rows[7][1]), (8, "another text under a used id")]
    return rows


@pytest.mark.parametrize("window", [8, 35, 70])
def test_matches_brute_force(spark, window):
    rows = sample_rows(window)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, start string, mask int")
    got = remove_repeated_passages(docs.repartition(5), window).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
