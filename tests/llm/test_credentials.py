"""Secret scans.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from cardlake.llm.credentials import Automaton, find_secrets


def base_spans(text):
    found = []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for order, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
                                                          ("hex", re.compile("[0-9a-f]+"), 0, 32)]):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_patterns_and_learned_formats(spark):
    rng = random.Random(9)
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    texts = [f"é word {rng.choice(['password=', 'API_KEY: ', 'Secret = '])}{pick(lower, 20)} more" for _ in range(80)]
    texts += [f"AKIA{pick(upper, 16)} and text" for _ in range(60)] + [f"sum {pick(lower, 64)}." for _ in range(20)]
    bare = "𝒳 see " + pick(lower, 20) + " here"
    texts += [None, "", "password=secret:abcdefghijk", "token = short", "toKen='a1b2c3d4e5'", "paſſword=a1b2c3d4e5f6", bare,
              "AKIA1234", "an-ordinary-hyphenated-word-of-2024", "password=" + pick(lower, 40), "x" * 100_000, pick(lower, 70_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    assert {i: [s for s in spans if s[0] != "format"] for i, spans in got.items()} == {i: base_spans(t) for i, t in enumerate(texts)}
    assert got[texts.index(bare)] == [("format", 6, 26)]
    assert not got[texts.index("an-ordinary-hyphenated-word-of-2024")]


def test_automaton_prefers_the_learned_format():
    model = Automaton(["AB-" + str(n) for n in range(1000, 1200)])
    assert model.likelihood("AB-7777") > model.likelihood("AB-77x7") and model.likelihood("AB-7777") > model.likelihood("7777-AB")


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
