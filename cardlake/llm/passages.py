"""Removal of passages that occur more than once in the corpus.

Every run of ``window`` words that also starts elsewhere is removed.  Two
merged count-min sketches tell which windows can be repeated.  The first counts
one short gram per group of neighbouring windows: the gram with the smallest
hash inside the window, which equal windows share.  The second counts the
windows whose gram is repeated.  Only what passes both is grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.sketch import is_repeated, repeated_hashes
from cardlake.llm.text import Words, mix, ngram_hashes, ngram_starts, slices, split_words

GRAM = 8
MAX_WINDOW = GRAM + 62

RUNS_SCHEMA = "doc_id long, _text long, start int, gram long, block long, windows array<long>"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


class Windows(NamedTuple):
    """Each window's first word, the place and hash of its smallest gram, and the hash of all its words."""

    starts: np.ndarray
    places: np.ndarray
    grams: np.ndarray
    hashes: np.ndarray

    def runs(self) -> np.ndarray:
        """The first of each group of neighbouring windows that share their smallest gram."""
        return np.flatnonzero((np.diff(self.places, prepend=-1) != 0) | (np.diff(self.starts, prepend=-2) != 1))

    def only(self, keep: np.ndarray) -> Windows:
        return Windows(*(values[keep] for values in self))


def find_windows(words: Words, window: int) -> Windows:
    """All windows of every text; of equal smallest grams, the leftmost counts."""
    starts, _ = ngram_starts(words.bounds, window)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Windows(starts, starts, none, none)
    grams = ngram_hashes(words.hashes, GRAM)
    place = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - GRAM + 1, 1
    while 2 * width <= span:
        place = np.minimum(place[:-width], place[width:])
        width *= 2
    if span > width:
        place = np.minimum(place[:width - span], place[span - width:])
    places = (place[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return Windows(starts, places, grams[places], ngram_hashes(words.hashes, window)[starts])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _repeated_runs(grams: np.ndarray, hashes: np.ndarray, sketch_bits: int, window: int,
                   batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that can be repeated; their hashes come with a block's first run in a slice only."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        found = find_windows(words, window)
        found = found.only(is_repeated(grams, found.grams, 2, sketch_bits - 1))
        found = found.only(is_repeated(hashes, found.hashes, 2, sketch_bits))
        if not len(found.starts):
            continue
        first = found.runs()
        count = np.diff(first, append=len(found.starts))
        offset = np.arange(len(found.starts)) - np.repeat(first, count)
        block = mix(np.add.reduceat(mix(found.hashes + offset.astype(np.uint64)), first) + count.astype(np.uint64))
        row = np.searchsorted(words.bounds, found.starts[first], "right") - 1
        new = np.zeros(len(first), bool)
        new[np.unique(block, return_index=True)[1]] = True
        windows = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], np.where(new, count, 0)])), pa.int32()),
                                           _signed(found.hashes[np.repeat(new, count)]), mask=pa.array(~new))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), batch.column("_text").take(pa.array(row)),
             pa.array((found.starts[first] - words.bounds[row]).astype(np.int32)),
             _signed(found.grams[first]), _signed(block), windows],
            ["doc_id", "_text", "start", "gram", "block", "windows"])


def _without_passages(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words under each marked window and join the others by one space."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        lists = batch.column("_repeated")
        marked = lists.flatten()
        per_row = np.diff(lists.offsets.to_numpy()) if len(marked) else np.zeros(batch.num_rows, np.int64)
        first = np.repeat(words.bounds[:-1], per_row) + marked.field("start").to_numpy().astype(np.int64)
        mask = marked.field("mask").to_numpy().view(np.uint64)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        for offset in range(MAX_WINDOW - GRAM + 1):
            at = first[(mask >> np.uint64(offset)) & np.uint64(1) == 1] + offset
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts, removed = [], []
        for i, text in enumerate(batch.column("text")):
            own = slice(words.bounds[i], words.bounds[i + 1])
            texts.append(_join(text, words, own, kept[own]))
            removed.append(int((~kept[own]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _join(text: pa.Scalar, words: Words, own: slice, kept: np.ndarray) -> str:
    parts = (text.as_py() or "").replace("\t", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ").replace("\r", " ")
    found = [word for word in parts.split(" ") if word]
    return " ".join(found if kept.all() else [found[i] for i in np.flatnonzero(kept)])


def remove_repeated_passages(documents: DataFrame, window: int = 35, sketch_bits: int = 27) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``documents (doc_id, text)``.

    A word is removed when it lies in a run of ``window`` words that starts
    anywhere else too, in the same text or in another; every occurrence goes,
    the first one included.  ``text`` holds the other words joined by one
    space.  Repeated rows count as separate texts.  A null or empty text has no
    words and comes back empty; a null ``doc_id`` is kept as it is.  Other
    columns are ignored.  ``window`` may be 8 to 70 words.

    The sketches have two rows of ``2**sketch_bits`` and of half as many cells;
    more of them save work on a corpus of many billion words.
    Windows are compared by a hash of all their words together with the hash
    of a gram inside them, 128 bits in all.
    """
    if not GRAM <= window <= MAX_WINDOW:
        raise ValueError(f"window must be {GRAM} to {MAX_WINDOW} words")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.xxhash64("text").alias("_text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            found = find_windows(split_words(batch.column("text")), window)
            yield found.grams[found.runs()]

    gram_bits = repeated_hashes(docs.select("text"), grams, 2, sketch_bits - 1)

    def windows_of_repeated_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            found = find_windows(split_words(batch.column("text")), window)
            yield found.hashes[is_repeated(gram_bits.value, found.grams, 2, sketch_bits - 1)]

    window_bits = repeated_hashes(docs.select("text"), windows_of_repeated_grams, 2, sketch_bits)
    runs = stored(docs.mapInArrow(lambda batches: _repeated_runs(gram_bits.value, window_bits.value, sketch_bits, window, batches),
                                  RUNS_SCHEMA), "passages")

    blocks = stored(runs.groupBy("gram", "block").agg(F.count(F.lit(1)).alias("copies"),
                                                      F.first("windows", ignorenulls=True).alias("windows")),
                    "passages")
    windows = blocks.select("gram", "block", "copies", F.posexplode("windows").alias("at", "hash"))
    repeated = stored(windows.groupBy("gram", "hash").agg(F.sum("copies").alias("_n")).filter("_n > 1")
                      .select("gram", "hash"), "passages")
    single = (windows.filter("copies = 1").join(repeated, ["gram", "hash"])
              .groupBy("gram", "block").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("mask")))
    whole = blocks.filter("copies > 1").select("gram", "block", F.expr("~shiftleft(-1L, size(windows))").alias("mask"))
    masks = stored(whole.unionByName(single), "passages")
    marked = (runs.select("doc_id", "_text", "start", "gram", "block").join(masks, ["gram", "block"])
              .groupBy("doc_id", "_text").agg(F.collect_set(F.struct("start", "mask")).alias("_repeated")))
    marked = stored(marked.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"), "_repeated"), "passages")
    joined = docs.join(marked, docs["doc_id"].eqNullSafe(marked["_id"]) & (docs["_text"] == marked["_hash"]), "left")
    joined = joined.select("doc_id", "text", F.coalesce("_repeated", F.expr("cast(array() as array<struct<start:int,mask:bigint>>)"))
                           .alias("_repeated"))
    return joined.mapInArrow(lambda batches: _without_passages(window, batches), RESULT_SCHEMA)
