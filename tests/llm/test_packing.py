"""Tokenised pieces against the tokenizer itself; packing by its rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from cardlake.llm.packing import best_fit, crossover, evolve, pack_pieces, token_pieces


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_match_the_tokenizer(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = ["Plain words, and more. Words,", None, "", "  \n ", "it's 42 o'clock...,, ok?!", "ΣΑΣ ΌΣΟΣ, İstanbul. ŉ ǅ",
             "a b c\td\re", "<|endoftext|> x<|startoftext|>y", "été. ́x 漢字, ﬁne.", "., , . ,. A.B",
             "नमस्ते दुनिया, ok", "é, É. e", "long text, " * 3000, "한", "x" * 5000 + "."]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    found = {}
    for row in token_pieces(docs, tokenizer_path, 100).orderBy("doc_id", "piece").collect():
        found.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in found[i] for x in np.frombuffer(r.ids, "<u4").tolist()] == ids
        assert [(r.start, r.length) for r in found[i]] == [(s, min(100, len(ids) - s)) for s in range(0, len(ids), 100)]


def test_packing_is_dense_and_gapless(spark):
    rng = random.Random(4)
    lengths = [min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(3000)]
    pieces = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    got = pack_pieces(pieces, max_tokens=100, problem_size=700).collect()
    assert sorted(r.length for r in got) == sorted(lengths)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= -(-sum(lengths) // 100) + 1


def test_more_problems_than_small_numbers_can_tell_apart(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "1 + id % 37 AS length")
    got = pack_pieces(pieces, max_tokens=100, islands=1, epochs=1, problem_size=10).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    assert len({(r.sequence_id, r.offset) for r in got}) == 3000
    fills = {}
    for r in got:
        fills[r.sequence_id] = fills.get(r.sequence_id, 0) + r.length
    assert max(fills.values()) <= 100


def test_evolution_needs_fewer_sequences_than_best_fit():
    # 90 sequences can be filled exactly, but the longest pieces first leave room that nothing fits.
    lengths = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    decreasing = best_fit(lengths, np.argsort(-lengths, kind="stable"), 100, [])
    evolved = evolve(lengths, 100, [], seed=0)
    assert sorted(i for items in evolved for i in items) == list(range(len(lengths)))
    assert len(evolved) < len(decreasing) == 110


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 60, 50)
    one = [[i] for i in range(50)]
    other = [[2 * i, 2 * i + 1] for i in range(25) if lengths[2 * i] + lengths[2 * i + 1] <= 100]
    other += [[i] for i in range(50) if not any(i in x for x in other)]
    child = crossover(lengths, 100, one, other, rng)
    assert sorted(i for items in child for i in items) == list(range(50))
    assert max(int(lengths[items].sum()) for items in child) <= 100


def test_empty_table(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long")).collect() == []
