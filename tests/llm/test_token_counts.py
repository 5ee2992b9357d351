"""Counts after edits against encoding the whole edited text."""

from __future__ import annotations

import os
import random

import pytest

from cardlake.llm.token_counts import PATTERN, TokenCounter, Tree, apply_edit, load_ranks, recount_tokens


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_random_edits(ranks_path):
    import tiktoken

    ranks = load_ranks(ranks_path)
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    counter, rng = TokenCounter(ranks), random.Random(1)
    piece = lambda n: "".join(rng.choice(["a", "b", " ", "  ", "\n", "'", "s", "re", "7", "é", "!", "word ", "          "]) for _ in range(n))
    fewer = 0
    for _ in range(150):
        text = piece(rng.choice([0, 1, 5, 300, 1500]))
        tree = Tree(*counter.leaves(counter.find(text)))
        for _ in range(8):
            start = rng.randrange(len(text) + 2)
            text, tree, encoded = apply_edit(counter, text, tree, start, start + rng.choice([0, 1, 2, 40]), piece(rng.choice([0, 1, 3, 60])))
            assert tree.sums[1].tolist() == [len(text), len(whole.encode_ordinary(text))]
            fewer += encoded < len(text) / 2
    assert fewer > 200


def test_table(spark, ranks_path):
    rows = [(1, "some text here", [(0, 4, "Any"), (3, 3, None)]), (2, None, None), (3, "", [(5, 9, "new")]), (None, "x y", []), (1, "again", None)]
    docs = spark.createDataFrame([(*r, 2) for r in rows], "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>, n_tokens int")
    got = recount_tokens(docs, ranks_path).collect()
    assert sorted((str(r.doc_id), r.text, r.n_tokens_before, r.n_tokens) for r in got) == sorted([
        ("1", "Any text here", 3, 3), ("2", "", 0, 0), ("3", "new", 0, 1), ("None", "x y", 2, 2), ("1", "again", 1, 1)])
    assert recount_tokens(docs.limit(0), ranks_path).collect() == []
