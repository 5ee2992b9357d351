"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into pieces that fit a sequence; pieces shorter than a
sequence are packed by a grouping genetic algorithm.  A solution is a set of
sequences.  Crossover puts whole well-filled sequences of one parent into the
other, removes the sequences that hold the same pieces, and places the
displaced pieces again by best fit.  Every few thousand pieces are a problem of
their own, worked on by several islands; after each epoch, an island receives
its neighbour's best solution.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.text import return_memory, slices, split_words, text_buffers

SLOT_BITS, SLOT_TOKENS = 20, 6
WORDS_A_CALL = 5000
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACED_SCHEMA = "_row long, _length long, sequence_id long, offset long, _fill long"
PLACES_SCHEMA = "problem long, island int, bins array<int>, n_bins int, rows array<long>, lengths array<int>"


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole columns, for byte-level tokenizers that end words with ``</w>`` and drop white space.

    White space separates words, so each word's tokens can be looked up.  The
    table has a fixed size: a word's hash gives its slot, where newer words
    replace older ones.  Words of letters, but for a last comma or full stop, are
    encoded by tiktoken from the same vocabulary, with a space for the word's end;
    all others by the tokenizer itself.

    Tasks that run in the same Python worker share the words of a broadcast tokenizer.
    """

    def __init__(self, definition: str):
        # Spark keeps all cores busy; the library's waiting threads would only use them up.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        letters, ranks = _byte_alphabet(), {}
        for token, i in json.loads(definition)["model"]["vocab"].items():
            core = token.removesuffix("</w>")
            if all(c in letters for c in core):
                ranks[bytes(letters[c] for c in core) + (b" " if core != token else b"")] = i
        self.plain = tiktoken.Encoding("words", pat_str=r"\S+ ?", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[i for token, i in ranks.items() if token.endswith(b" ")]] = True
        self.marks = {mark: ids[0] for mark in ",." if len(ids := self.tokenizer.encode(mark, add_special_tokens=False).ids) == 1}
        slots = np.arange(1 << SLOT_BITS, dtype=np.uint64)
        self.keys = ~slots << np.uint64(64 - SLOT_BITS)
        self.counts = np.zeros(len(slots), np.int64)
        self.tokens = np.zeros((len(slots), SLOT_TOKENS), np.uint32)

    def __reduce__(self):
        return type(self), (self.definition,)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of letters in one array, and how many each has."""
        parts = [self.plain.encode_to_numpy(" ".join(words[i:i + WORDS_A_CALL]) + " ") for i in range(0, len(words), WORDS_A_CALL)]
        ids = np.concatenate([np.zeros(0, np.uint32), *parts])
        return ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)

    def _encode_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words."""
        plain: dict[str, int] = {}
        others: list[str] = []
        core, mark = np.zeros(len(words), np.int64), np.full(len(words), -1, np.int64)
        for i, word in enumerate(words):
            own = word[:-1] if word[-1:] in self.marks else word
            lowered = own.lower() if own.isascii() else self.tokenizer.normalizer.normalize_str(own)
            if lowered.isalpha():
                core[i] = plain.setdefault(lowered, len(plain))
                if own is not word:
                    mark[i] = self.marks[word[-1]]
            else:
                others.append(word)
                core[i] = -len(others)
        parts = self._encode_plain(list(plain)), self._encode_others(others)
        core[core < 0] = len(plain) - 1 - core[core < 0]
        ids, counts = (np.concatenate(part) for part in zip(*parts))
        lengths, ends = counts[core] + (mark >= 0), np.cumsum(counts[core] + (mark >= 0))
        found = np.append(ids, np.uint32(0))[np.minimum(_runs((np.cumsum(counts) - counts)[core], lengths), len(ids))]
        found[ends[mark >= 0] - 1] = mark[mark >= 0]
        return found, lengths

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        short = counts <= SLOT_TOKENS
        rows = np.zeros((int(short.sum()), SLOT_TOKENS), np.uint32)
        rows[np.arange(SLOT_TOKENS) < counts[short][:, None]] = ids[np.repeat(short, counts)]
        slots, first = np.unique(hashes[short] >> np.uint64(64 - SLOT_BITS), return_index=True)
        self.keys[slots], self.counts[slots], self.tokens[slots] = hashes[short][first], counts[short][first], rows[first]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows in one array, and the bounds of each row's part; a null is an empty text."""
        words, (data, _) = split_words(column), text_buffers(column)
        slots = words.hashes >> np.uint64(64 - SLOT_BITS)
        new = self.keys[slots] != words.hashes
        hashes, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
        spans = zip(words.starts[new][first].tolist(), words.ends[new][first].tolist())
        ids, counts = self._encode_words([data[start:end].tobytes().decode() for start, end in spans])

        lengths, begins = self.counts[slots], slots.astype(np.int64) * SLOT_TOKENS
        lengths[new], begins[new] = counts[which], (np.cumsum(counts) - counts)[which]
        places, is_new = _runs(begins, lengths), np.repeat(new, lengths)
        found = np.empty(len(places), np.uint32)
        found[is_new], found[~is_new] = ids[places[is_new]], self.tokens.ravel()[places[~is_new]]
        self._remember(hashes, ids, counts)
        return found, np.concatenate([[0], np.cumsum(lengths)])[words.bounds]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run behind the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _pieces(tokenizer: WordTokenizer, size: int, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found, bounds = tokenizer.encode(batch.column("text"))
        rows = []
        for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
            ids = np.append(found[first:last], np.uint32(end_id)).astype("<u4")
            rows += [(doc_id, i, start, len(ids[start:start + size]), ids[start:start + size].tobytes())
                     for i, start in enumerate(range(0, len(ids), size))]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every text's token ids, then ``end_id``, cut at ``max_tokens``.

    ``ids`` are little-endian unsigned 32-bit numbers.  Only longer documents
    are cut.  A null or empty text consists of ``end_id`` alone; a null
    ``doc_id`` is kept; other columns are ignored.  ``tokenizer_path`` names a
    definition for the tokenizers library: byte-level, with token numbers in the
    order of the merges, word ends marked ``</w>``, and white space dropped.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    if json.loads(definition)["model"].get("end_of_word_suffix") != "</w>" or "ByteLevel" not in definition:
        raise ValueError("the tokenizer must end words with </w> and be byte-level")
    held = documents.sparkSession.sparkContext.broadcast(WordTokenizer(definition))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(lambda batches: _pieces(held.value, max_tokens, end_id, batches), PIECES_SCHEMA)


def best_fit(lengths: np.ndarray, order: np.ndarray, size: int, bins: list[list[int]]) -> list[list[int]]:
    """Place the pieces of ``order`` into ``bins`` or new ones, each where the least room is left."""
    rooms: dict[int, list[int]] = {}
    open_rooms = 0
    for i, items in enumerate(bins):
        room = size - int(lengths[items].sum())
        rooms.setdefault(room, []).append(i)
        open_rooms |= 1 << room
    for item in order.tolist():
        length = int(lengths[item])
        above = open_rooms >> length
        if above:
            room = length + (above & -above).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        rooms.setdefault(room - length, []).append(at)
        open_rooms |= 1 << (room - length)
    return bins


def _fills(lengths: np.ndarray, bins: list[list[int]]) -> list[int]:
    sizes = lengths.tolist()
    return [sum([sizes[i] for i in items]) for items in bins]


def crossover(lengths: np.ndarray, size: int, receiver: list[list[int]], giver: list[list[int]],
              rng: np.random.Generator) -> list[list[int]]:
    """``receiver`` with some of ``giver``'s full sequences in place of those that hold their pieces.

    Sequences of ``receiver`` that are not full are taken apart too.  All
    displaced pieces are placed again by best fit, roughly the longest first.
    """
    full = [items for items, fill in zip(giver, _fills(lengths, giver)) if fill == size]
    chosen = [full[i] for i in rng.permutation(len(full))[:-(-2 * len(full) // 3)]]
    taken = {item for items in chosen for item in items}
    kept = [items for items, fill in zip(receiver, _fills(lengths, receiver)) if fill == size and taken.isdisjoint(items)]
    held = taken.union(*kept)
    displaced = np.array([i for i in range(len(lengths)) if i not in held], np.int64)
    order = displaced[np.argsort(-lengths[displaced] * rng.uniform(0.9, 1, len(displaced)), kind="stable")]
    return best_fit(lengths, order, size, [list(items) for items in [*chosen, *kept]])


def _cost(lengths: np.ndarray, bins: list[list[int]]) -> tuple[int, int]:
    """Fewer sequences are better, then unevenly filled ones, whose room is in one place."""
    return len(bins), -sum(fill * fill for fill in _fills(lengths, bins))


def evolve(lengths: np.ndarray, size: int, known: list[list[list[int]]], seed: int, population: int = 4,
           generations: int = 10) -> list[list[int]]:
    """The best solution after some generations from the ``known`` ones and best fits in random order.

    Ends early only with as few sequences as the pieces' total length needs: no solution has fewer.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // size)
    solutions = list(known)
    while len(solutions) < population:
        solutions.append(best_fit(lengths, rng.permutation(len(lengths)), size, []))
    ranked = sorted(((_cost(lengths, bins), bins) for bins in solutions), key=lambda s: s[0])
    for _ in range(generations):
        if ranked[0][0][0] == least:
            break
        child = crossover(lengths, size, ranked[0][1], ranked[int(rng.integers(1, len(ranked)))][1], rng)
        ranked[-1] = _cost(lengths, child), child
        ranked.sort(key=lambda s: s[0])
    return ranked[0][1]


def _epoch(size: int, epoch: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                lengths, known = np.asarray(row.lengths, np.int64), []
                for labels in (getattr(row, "bins", None), getattr(row, "guest", None)):
                    if labels is not None:
                        order = np.argsort(labels, kind="stable")
                        cuts = np.flatnonzero(np.diff(np.asarray(labels)[order])) + 1
                        known.append([part.tolist() for part in np.split(order, cuts)])
                best = evolve(lengths, size, known, 97 * epoch + row.island)
                labels = np.zeros(len(lengths), np.int32)
                for i, items in enumerate(best):
                    labels[items] = i
                found.append((row.problem, row.island, labels, len(best), row.rows, row.lengths))
            yield pd.DataFrame(found, columns=["problem", "island", "bins", "n_bins", "rows", "lengths"])
        return_memory()

    return run


def _places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each piece's sequence, its place behind the earlier pieces there, and how full the sequence is."""
    for frame in frames:
        for row in frame.itertuples():
            labels, sizes = np.asarray(row.bins, np.int64), np.asarray(row.lengths, np.int64)
            order = np.argsort(labels, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.flatnonzero(np.diff(labels[order], prepend=-1))
            yield pd.DataFrame({"_row": np.asarray(row.rows)[order], "_length": sizes[order], "sequence_id": (row.problem << 24) + labels[order],
                                "offset": before - np.repeat(before[first], np.diff(first, append=len(order))),
                                "_fill": np.bincount(labels, sizes)[labels[order]].astype(np.int64)})
    return_memory()


def _pack(pieces: DataFrame, problems: int, max_tokens: int, islands: int, epochs: int) -> DataFrame:
    """Places of ``pieces (_row, _length)``, dealt by hash into independent problems."""
    dealt = (pieces.groupBy(F.pmod(F.xxhash64("_row"), F.lit(problems)).alias("problem"))
             .agg(F.collect_list(F.struct("_row", F.col("_length").cast("int").alias("_length"))).alias("_pieces"))
             .select("problem", F.col("_pieces._row").alias("rows"), F.col("_pieces._length").alias("lengths")))
    state = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).repartition("problem", "island")
    state = stored(state.mapInPandas(_epoch(max_tokens, 0), PLACES_SCHEMA), "packing")
    for epoch in range(1, epochs):
        guests = state.select("problem", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                              F.col("bins").alias("guest"))
        state = stored(state.join(guests, ["problem", "island"]).mapInPandas(_epoch(max_tokens, epoch), PLACES_SCHEMA), "packing")
    best = state.groupBy("problem").agg(F.min_by(F.struct("rows", "bins", "lengths"), F.struct("n_bins", "island")).alias("_b"))
    return stored(best.select("problem", "_b.*").mapInPandas(_places, PLACED_SCHEMA), "packing")


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, islands: int = 2, epochs: int = 2,
                problem_size: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies in a sequence of ``max_tokens``.

    ``length`` must be 1 to ``max_tokens``.  Pieces of a sequence follow each
    other without gaps from offset 0.  Repeated rows are packed each on its
    own.  Columns named like the two added ones are replaced.

    Rows are dealt by hash into problems of about ``problem_size`` pieces,
    which bounds the memory of a task whatever the input.  Sequences that are
    left with room are taken apart, and their pieces packed again together with
    those of all other problems, until one problem holds them all.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*names).withColumn("_at", F.monotonically_increasing_id()), "packing")
    left, placed = rows.filter(F.col("length") < max_tokens).select(F.col("_at").alias("_row"), F.col("length").alias("_length")), []
    count, before = left.count(), None
    while count:
        problems = max(1, round(count / problem_size))
        found = _pack(left, problems, max_tokens, islands, epochs).withColumn("sequence_id", F.col("sequence_id") + (len(placed) << 56))
        roomy = F.lit(problems > 1) & (F.col("_fill") < max_tokens)
        left, before = found.filter(roomy).select("_row", "_length"), count
        count = left.count()
        if 2 * count > before:  # lengths that hardly ever fill a sequence
            roomy, count = F.lit(False), 0
        placed.append(found.filter(~roomy).select("_row", "sequence_id", "offset"))
    if not placed:
        return rows.select(*names, (-1 - F.col("_at")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    whole = rows.join(reduce(DataFrame.unionByName, placed), F.col("_at") == F.col("_row"), "left")
    return whole.select(*names, F.coalesce("sequence_id", -1 - F.col("_at")).alias("sequence_id"),
                        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))
