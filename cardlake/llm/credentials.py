"""Search for secrets: fixed patterns first, then formats learned from what they found.

The learned part infers a probabilistic automaton for each kind of credential.
The credentials' prefix tree is folded by merging states whose outgoing
frequencies are statistically compatible.  A candidate is reported when an
automaton finds its format about as likely as those of the labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
LEARNED = "format"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
KINDS = [kind for kind, *_ in PATTERNS] + [LEARNED]
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def char_class(char: str) -> str:
    """Formats are sequences of digits, hexadecimal and other letters by case, and signs."""
    if char.isdigit():
        return "0"
    if char.isalpha():
        return ("f" if char in "abcdef" else "z") if char.islower() else ("F" if char in "ABCDEF" else "Z")
    return char


class Automaton:
    """A probabilistic automaton learned from example strings."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in map(char_class, example):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][symbol]
            self.counts[state][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _compatible(self, one: int, other: int) -> bool:
        """Whether both states and all that follow differ by no more than chance (Hoeffding bound)."""
        queue = [(one, other)]
        while queue:
            a, b = queue.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not n or not m:
                continue
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][symbol] / n - self.counts[b][symbol] / m) > allowed:
                    return False
            queue += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys() if self.next[a][s] != self.next[b][s]]
            if len(queue) > 10_000:
                return False
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the states that it now shares."""
        queue = [(into, state)]
        while queue:
            a, b = queue.pop()
            self.counts[a].update(self.counts[b])
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    queue.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        kept, seen = [0], {0}
        while True:
            edge = next(((s, symbol, child) for s in kept for symbol, child in sorted(self.next[s].items()) if child not in seen), None)
            if edge is None:
                return
            parent, symbol, child = edge
            match = next((s for s in kept if self._compatible(s, child)), None)
            if match is None:
                kept.append(child)
                seen.add(child)
            else:
                self.next[parent][symbol] = match
                self._fold(match, child)

    def likelihood(self, text: str) -> float:
        """Mean log2 probability of the text's symbols and of its end."""
        state, total, symbols = 0, 0.0, [*map(char_class, text), ""]
        for symbol in symbols:
            n = sum(self.counts[state].values())
            total += math.log2((self.counts[state][symbol] + 0.01) / (n + 0.1))
            if symbol and symbol not in self.next[state]:
                return -10.0
            state = self.next[state].get(symbol, state)
        return total / len(symbols)


def _scan(texts: pd.Series) -> pd.Series:
    """Pattern matches of each text, and candidates: long words with letters and digits outside of them."""
    patterns = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in PATTERNS]
    candidate, out = re.compile(CANDIDATE), []
    for text in texts:
        spans = [{"kind": kind, "start": m.start(), "end": m.end(), "value": m[group]}
                 for kind, pattern, group, least in patterns for m in pattern.finditer(text or "") if len(m[group]) >= least]
        for m in candidate.finditer(text or ""):
            word = m[0]
            if not word.isalpha() and re.search("[0-9]", word) and re.search("[A-Za-z]", word) \
                    and all(m.end() <= s["start"] or s["end"] <= m.start() for s in spans):
                spans.append({"kind": LEARNED, "start": m.start(), "end": m.end(), "value": word})
        out.append(spans)
    return pd.Series(out, dtype=object)


def find_secrets(documents: DataFrame, sample: int = 300, max_example: int = 200) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``documents (doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end, value)`` in code points, end
    exclusive, ordered by start and then by kind.  ``assign``, ``access`` and
    ``hex`` are the patterns' leftmost matches; ``format`` spans are further
    words of 16 characters or more whose format one of the learned automata
    finds as likely as 49 in 50 of its examples.  About ``sample`` examples
    of each kind, up to ``max_example`` characters long, are learned from.  A
    null or empty text has no spans; repeated rows are reported each.

    Texts are scanned once; what was found is stored and scored from there.
    """
    found = stored(documents.select("doc_id", F.pandas_udf(_scan, f"array<{SPAN}>")("text").alias("spans")), "credentials")
    labelled = (found.select(F.explode("spans").alias("s")).select("s.kind", "s.value")
                .filter((F.col("kind") != LEARNED) & (F.char_length("value") <= max_example)).distinct())
    totals = {r.kind: r["count"] for r in labelled.groupBy("kind").count().collect()}
    share = F.lit(0.0)
    for kind, total in totals.items():
        share = F.when(F.col("kind") == kind, F.lit(sample / total)).otherwise(share)
    examples: dict[str, list[str]] = {}
    for row in labelled.filter(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < 1_000_000 * share).orderBy("kind", "value").collect():
        examples.setdefault(row.kind, []).append(row.value)
    models = []
    for values in examples.values():
        model = Automaton(values)
        scores = sorted(map(model.likelihood, values))
        models.append((model, scores[len(scores) // 50]))
    held = documents.sparkSession.sparkContext.broadcast(models)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["spans"] = [sorted((s for s in spans if s["kind"] != LEARNED
                                      or any(model.likelihood(s["value"]) >= least for model, least in held.value)),
                                     key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in frame["spans"]]
            yield frame

    plain = found.filter(~F.exists("spans", lambda s: s["kind"] == LEARNED))
    order = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                         .otherwise(F.array_position(F.lit(KINDS), a["kind"]).cast("int") - F.array_position(F.lit(KINDS), b["kind"]).cast("int")))
    scored = found.filter(F.exists("spans", lambda s: s["kind"] == LEARNED)).mapInPandas(choose, found.schema)
    return plain.select("doc_id", order.alias("spans")).unionByName(scored)
