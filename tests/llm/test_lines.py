"""Shared-line removal on hand-made rows and against a plain rewrite."""

from __future__ import annotations

import random

from cardlake.llm.lines import drop_repeated_lines


def brute_force(rows, min_chars, min_documents):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < min_documents
                or min(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_rewrite(spark):
    rng = random.Random(2)
    pool = [f"{'Shared' if i % 2 else 'gemeinsam ü'} line {i}" for i in range(30)] + ["short", "", "  ", "ÀÉ upper line"]
    vary = lambda s: rng.choice([s, s.upper() if s.isascii() else s, f" \t{s}\r", s + " "])
    rows = [(i, "\n".join(vary(rng.choice(pool)) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n\n"), (None, "shared line 1\nshared line 3"), (73, "Shared line 1"), (5, rows[5][1]),
             (5, "shared line 1\nanother text"), (74, "\n".join(f"line number {i}" for i in range(20000)) + "\nShared line 5")]
    docs = spark.createDataFrame([(i, t, 1, "s", 3) for i, t in rows], "doc_id long, text string, n_lines int, at string, `a.b` int")
    for limits in ((10, 2), (3, 5)):
        result = drop_repeated_lines(docs, *limits)
        assert sorted(result.columns) == ["a.b", "at", "doc_id", "n_dropped", "n_lines", "text"]
        got = result.select("doc_id", "text", "n_lines", "n_dropped").collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, *limits)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
