"""Token counts that follow edits without encoding whole documents again.

A text is split into pre-tokens, which a byte-pair encoder never joins.  Its
tree has a leaf for every few pre-tokens, with their characters and tokens, and
sums above them.  An edit descends to the leaves that it touches.  These are
encoded again together with the leaves around them, until a boundary falls on
an old one, and the sums above them are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 16
MAX_WORDS = 500_000
# The encoder's own split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts the tokens of pre-tokens, each distinct one once."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import tiktoken

        self.find = regex.compile(PATTERN).findall
        self.encode = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, int] = {}

    def leaves(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of each run of ``LEAF`` pre-tokens."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        for part in set(parts).difference(self.known):
            self.known[part] = len(self.encode(part))
        starts = np.arange(0, len(parts), LEAF)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return (np.add.reduceat(np.fromiter(map(len, parts), np.int64, len(parts)), starts),
                np.add.reduceat(np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts)), starts))


class Tree:
    """Character and token sums over leaves: node 1 is the root, node i has children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + len(chars)] = np.stack([chars, tokens], axis=1)
        width = self.size
        while width > 1:
            self.sums[width // 2:width] = self.sums[width:2 * width].reshape(-1, 2, 2).sum(axis=1)
            width //= 2
        self.used = len(chars)

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if char >= before + self.sums[node, 0] and self.sums[node + 1, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.size, before

    def replace(self, first: int, last: int, chars: np.ndarray, tokens: np.ndarray) -> Tree:
        """Put other leaves in place of ``first`` to ``last``; only sums above them change if they fit there."""
        room = last - first
        if len(chars) > room:
            own = self.sums[self.size:self.size + self.used]
            merged = np.concatenate([own[:first], np.stack([chars, tokens], axis=1), own[last:]])
            return Tree(merged[:, 0], merged[:, 1])
        self.sums[self.size + first:self.size + last] = 0
        self.sums[self.size + first:self.size + first + len(chars)] = np.stack([chars, tokens], axis=1)
        low, high = (self.size + first) // 2, (self.size + last - 1) // 2
        while low:
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2].reshape(-1, 2, 2).sum(axis=1)
            low, high = low // 2, high // 2
        return self


def apply_edit(counter: TokenCounter, text: str, tree: Tree, start: int, end: int, new: str) -> tuple[str, Tree, int]:
    """The edited text, its tree, and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited = text[:start] + new + text[end:]
    if not tree.used:
        return edited, Tree(*counter.leaves(counter.find(edited))), len(edited)
    sums = tree.sums[tree.size:tree.size + tree.used, 0]
    first, before = tree.leaf_at(max(start - 1, 0))
    for _ in range(2):
        while first and (first := first - 1) and not sums[first]:
            pass
        before = int(sums[:first].sum())
    last, left = tree.leaf_at(min(end, len(text) - 1))
    after, steps = left + int(sums[last]), 2
    last += 1
    while True:
        stop = min(tree.used, last + steps)
        reach = after + int(sums[last:stop].sum())
        region = edited[before:reach + len(edited) - len(text)]
        inner = len(region) - (reach - after)
        parts = counter.find(region)
        if stop == tree.used:
            return edited, tree.replace(first, stop, *counter.leaves(parts)), len(region)
        ends = np.cumsum([len(part) for part in parts])
        if inner in ends:
            own = parts[:int(np.searchsorted(ends, inner)) + 1]
            return edited, tree.replace(first, last, *counter.leaves(own)), len(region)
        steps *= 2


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def recount_tokens(revisions: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts before and after edits, for every row of ``revisions (doc_id, text, edits)``.

    ``edits`` is an array of ``(start, end, replacement)`` in code points, each
    applied to the text that the earlier ones left; positions beyond the text
    mean its end.  Returns ``(doc_id, text, n_tokens_before, n_tokens, n_chars_encoded)``
    with the edited text; the last column counts the characters that the edits
    made necessary to encode.  Null texts, edits and replacements are empty.
    ``ranks_path`` names a file of byte-pair ranks.
    """
    ranks = revisions.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(ranks.value)
        for frame in frames:
            rows = []
            for doc_id, text, edits in zip(frame["doc_id"], frame["text"], frame["edits"]):
                text = text or ""
                tree, encoded = Tree(*counter.leaves(counter.find(text))), 0
                before = int(tree.sums[1, 1])
                for edit in edits if edits is not None else ():
                    text, tree, more = apply_edit(counter, text, tree, edit["start"], edit["end"], edit["replacement"] or "")
                    encoded += more
                rows.append((doc_id, text, before, int(tree.sums[1, 1]), encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_tokens_before", "n_tokens", "n_chars_encoded"]).astype({"doc_id": "Int64"})

    return (revisions.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "edits")
            .mapInPandas(count, "doc_id long, text string, n_tokens_before long, n_tokens long, n_chars_encoded long"))
