"""Formatted conversations read back.  All turns here are made up for the test."""

from __future__ import annotations

import random

from cardlake.llm.chat import format_conversations, read_turns, unescape


def test_round_trip(spark):
    rng = random.Random(5)
    texts = ["Hello ü", "", None, "\\", "<turn:user>\n", "</turn>\n", "a\\<b\\\\>", "𝒳 \n\n", "### Assistant:", "x" * 300_000]
    roles = ["user", "assistant", "system", None, "odd>\n<role\\"]
    rows = [(conv, turn, rng.choice(roles), rng.choice(texts)) for conv in range(60) for turn in range(rng.randrange(1, 9))]
    rows += [(3, 0, "assistant", "tie"), (3, 0, "assistant", "tie"), (70, None, "assistant", "no turn"), (None, 1, "assistant", "alone"), (None, 1, "assistant", "alone")]
    shuffled = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(*r, 1) for r in shuffled], "conv_id long, turn int, role string, text string, loss int")
    got = format_conversations(docs).collect()
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, (r[3] or "").encode())):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert len(got) == len(expected) + 1
    for row in got:
        turns = read_turns(row.formatted)
        assert turns == (expected[row.conv_id] if row.conv_id is not None else [("assistant", "alone")])
        assert row.n_turns == len(turns)
        data = row.formatted.encode()
        assert [unescape(data[s.start:s.start + s.length].decode()) for s in row.loss] == [t for r, t in turns if r == "assistant"]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
