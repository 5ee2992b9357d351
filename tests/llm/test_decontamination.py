"""Benchmark items inside documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from cardlake.llm.decontamination import drop_contaminated, find_benchmark_items


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, length=5):
    words = split(text)
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)} if length else set()


def contained(item, text):
    """Number of the item's shingles and of those in the text; a short item is one shingle."""
    length = min(5, len(split(item)))
    wanted = shingles(item, length)
    return len(wanted), len(wanted & shingles(text, length))


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    text = lambda n: [rng.choice(["Über", "the", "X"]) + str(rng.randrange(2000)) for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([5, 6, 9, 20, 40, 70])))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "too short here"), (3, "the same id for another text of eight words"), (None, "an item that has no id at all")]
    docs = []
    for i in range(90):
        words = text(rng.randrange(200))
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items)[1] or "").split()
            for _ in range(rng.randrange(3)):
                if passage:
                    passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(2):]
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(200, None), (201, ""), (None, items[0][1]), (5, items[1][1].upper()), (202, " ".join(text(30000)) + " " + items[2][1])]
    counts = [(d, u, i, *contained(t, u)) for d, u in docs for i, t in items]
    expected = sorted(((d, i, n, found) for d, _, i, n, found in counts if n and 100 * found >= 75 * n), key=str)
    assert len(expected) > 20
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    got = find_benchmark_items(table, benchmark).collect()
    assert sorted(map(tuple, got), key=str) == expected
    leaked = {(d, u) for d, u, _, n, found in counts if n and 100 * found >= 75 * n}
    clean = [row for row in docs if row not in leaked]
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame(clean, "doc_id long, text string").collect()))


def test_items_of_fewer_than_five_words(spark):
    items = [(1, "Paris"), (2, "forty two apples"), (3, "\u6771\u4eac\u306f\u65e5\u672c\u306e\u9996\u90fd\u3067\u3059\u3002"), (4, "one two three four"), (5, " ")]
    docs = [(1, "in paris"), (2, "FORTY two\napples and"), (3, "forty two green apples"), (4, items[2][1]), (5, "zero one two three four five"), (6, "")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, 1), (2, 2, 1, 1), (4, 3, 1, 1), (5, 4, 1, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert find_benchmark_items(none, none).collect() == []
