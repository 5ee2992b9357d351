"""Text measures and adaptive thresholds against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardlake.llm.quality import judge_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_and_verdicts(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("w" * rng.randrange(1, 6) + str(rng.randrange(500)) for _ in range(n))
    rows = [(i, text(rng.randrange(15, 60)) + "\n" + text(9), "en", f"s{i % 2}") for i in range(80)]
    repeated = text(12)
    rows += [(100, " ".join([repeated] * 9), "en", "s0"), (101, text(50) + "\n" + repeated + "\n" + repeated, "en", "s0"),
             (102, None, None, None), (103, "", "en", None), (104, " \n\t", "de", "s1"), (105, "a b " * 40, "en", "s1"),
             (106, " ".join(w + "%%&&" for w in text(60).split()), "en", "s0"), (107, "ü € 𝒳 | <a>\x0b" + text(20000), None, "s1"),
             (None, text(40), "en", "s0"), (100, text(30), "en", "s0"), (108, "same line here\n" * 3 + text(40), "en", "s1")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_words int")
    got = judge_quality(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter((r[0], *measures(r[1])) for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    dropped = {r.doc_id for r in got if not r.kept and not r.base_failed}
    assert dropped == {106}


def test_symbols_are_judged_by_what_is_usual_in_the_group(spark):
    rng = random.Random(7)
    words = lambda n: [rng.choice("abcdefgh") * 4 + str(rng.randrange(100, 999)) for _ in range(n)]
    menu = lambda every: " ".join(w + " |" * (i % every == 0) for i, w in enumerate(words(60)))
    rows = [(i, " ".join(words(40)), "prose") for i in range(40)] + [(100 + i, menu(2 + i % 5), "tables") for i in range(40)]
    rows += [(200, menu(2), "prose"), (201, menu(3), "prose"), (202, " ".join(w + " | | |" for w in words(60)), "tables"),
             (203, " ".join(w * 2 for w in words(60)), "prose")]
    docs = spark.createDataFrame([(i, t, "en", s) for i, t, s in rows], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(docs).collect() if not r.kept} == {200, 201, 202, 203}


def test_verdicts_follow_from_each_groups_quantiles(spark):
    rng = random.Random(8)

    def text():
        n, share, lines = rng.randrange(20, 80), rng.choice([0] * 17 + [0.1, 0.5, 3]), rng.randrange(1, 6)
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) + "|" * int(share + rng.random()) for _ in range(n)]
        return " ".join(words) + "\nthe same line" * rng.choice([0] * 16 + [1, lines, 9, 9])

    rows = [(i, text(), rng.choice(["en", "de", None]), rng.choice(["a", None])) for i in range(600)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    groups = {}
    for i, _, *group in rows:
        if not got[i].base_failed:
            groups.setdefault(tuple(group), []).append(got[i])
    kept, by_quartiles = set(), 0
    for members in groups.values():
        usual = set(r.doc_id for r in members)
        for count, of in (("n_symbols", "n_words"), ("n_dup_lines", "n_lines"), ("word_chars", "n_words")):
            ordered = sorted(r[count] / r[of] for r in members)
            low, high, upper = (ordered[-(-len(ordered) * q // 100) - 1] for q in (25, 75, 90))
            by_quartiles += high > low
            limit = high + 4 * (high - low) if high > low else upper + 4 * (upper - high)
            usual -= {r.doc_id for r in members if r[count] > limit * r[of] + 2}
        kept |= usual
    assert {i for i, r in got.items() if r.kept} == kept
    assert 0 < by_quartiles < 18 and 20 < len(kept) < sum(map(len, groups.values()))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
