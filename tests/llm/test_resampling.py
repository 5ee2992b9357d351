"""Importance resampling against a plain rewrite."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from cardlake.llm.resampling import resample

SEPARATORS = "[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text, max_ngram, buckets):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(SEPARATORS, lowered) if w]
    grams = [" ".join(words[i:i + n]) for n in range(1, max_ngram + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % buckets for g in grams]


def plain_resample(rows, target, percent, min_words, max_ngram, buckets, seed):
    own = [(doc_id, *features(text, max_ngram, buckets)) for doc_id, text in rows]
    corpus = Counter(f for _, _, found in own for f in found)
    wanted = Counter(f for text in target for f in features(text, max_ngram, buckets)[1])
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + buckets) / ((corpus[b] + 1) * (all_wanted + buckets))))
    scored = []
    for doc_id, n_words, found in own:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    eligible = sorted((r for r in scored if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for i, row in enumerate(eligible[:percent * len(eligible) // 100]):
        row[4] = i + 1
    return sorted((tuple(r[:5]) for r in scored), key=str)


@pytest.mark.parametrize(("max_ngram", "buckets"), [(1, 10_000), (3, 97), (2, 100_000)])
def test_matches_plain_rewrite(spark, max_ngram, buckets):
    rng = random.Random(3)
    pool = ["the", "The", "bank", "naïve", "ÀB", "4711", "it's", "日本語", "zinc", "<p>", "--", "x_y"]
    text = lambda: "".join(rng.choice(pool) + rng.choice([" ", "  ", "\n", ", ", "\t"]) for _ in range(rng.randrange(60)))
    rows = [(i, text()) for i in range(120)] + [(300, None), (301, ""), (302, " .,; "), (None, text() * 3), (303, "bank " * 60_000)]
    rows += [rows[5], rows[5], (7, text())]
    target = ["The bank is a bank.", None, "", "zinc 4711"]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, rank int, _index int, `a.b` int")
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, max_ngram, buckets, 11)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_resample(rows, target, 30, 5, max_ngram, buckets, 11)


def test_prefers_texts_like_the_target(spark):
    rows = [(i, " ".join([("loan rate credit" if i % 5 == 0 else "river stone cloud")] * 10)) for i in range(500)]
    target = spark.createDataFrame([("credit loan",)], "text string")
    drawn = [r.doc_id for r in resample(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=10).collect() if r.rank]
    assert len(drawn) == 50 and sum(i % 5 == 0 for i in drawn) > 25


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(none, some).collect() == []
    assert [r.rank for r in resample(some, none, percent=100, min_words=1).collect()] == [1]
