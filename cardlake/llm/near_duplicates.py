"""Groups of documents whose word n-grams overlap: an exact Jaccard join.

A document is the set of its distinct shingles.  Two sets can only reach the
threshold if they share a shingle among their first few, the prefix, once all
sets are sorted alike, from rare to frequent.  Count-min sketches give the
order: a document with enough shingles of its own has nothing to compare, and a
passage that many documents share rarely makes two of them candidates.
Documents with the same prefix and size form one group.  Groups that share a
prefix shingle and are near enough in size are candidates; their members are
then compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.sketch import SEGMENT_BITS, estimated_counts, hash_counts, is_repeated, repeated_hashes
from cardlake.llm.text import mix, ngram_hashes, ngram_starts, slices, split_words
from cardlake.operators.components import connected_components

SHINGLE = 5
BLOCK = 1024
COLUMNS_AT_ONCE = 1024
MAX_SKETCH_BITS, MEMBER_BITS = 30, 26

SETS_SCHEMA = "doc_id long, n_shingles long, content long, n_unique long, shingles binary"
PREFIX_SCHEMA = "content long, doc_id long, n_shingles long, prefix_group long, prefix array<long>"


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within each, and the bounds of each text's part.

    A text with fewer words than a shingle has one: its whole word sequence.
    """
    words = split_words(column, lower=True)
    starts, counts = ngram_starts(words.bounds, size)
    grams = ngram_hashes(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    ends = np.cumsum(counts)
    sets = []
    for i, count in enumerate(counts):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        if count:
            sets.append(np.unique(grams[ends[i] - count:ends[i]]))
        elif len(own):
            sets.append(ngram_hashes(own, len(own)) ^ np.uint64(len(own)))
        else:
            sets.append(grams[:0])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-size * percent // 100) + 1


def _total(values: np.ndarray) -> int:
    """One hash of a set."""
    return int(mix(mix(values).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def _describe(bits: np.ndarray, width_bits: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and content hash, and its shared shingles if it can have a partner."""
    for batch in slices(batches, "text"):
        values, bounds = shingle_sets(batch.column("text"))
        repeated = is_repeated(bits, values, 1, width_bits)
        rows = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            own, shared = values[start:stop], repeated[start:stop]
            unique = len(own) - int(shared.sum())
            possible = len(own) and unique < _prefix_length(len(own), percent)
            rows.append((len(own), _total(own), unique, own[shared].tobytes() if possible else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
            ["doc_id", "n_shingles", "content", "n_unique", "shingles"])


def _refine(bits: np.ndarray, width_bits: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_describe`` that can still have a partner once only their own shingles count, without those that none of them shares."""
    for batch in batches:
        rows = []
        for doc_id, size, content, unique, data in zip(*(column.to_pylist() for column in batch.columns)):
            own = np.frombuffer(data, np.uint64)
            shared = own[is_repeated(bits, own, 1, width_bits)]
            unique += len(own) - len(shared)
            if unique < _prefix_length(size, percent):
                rows.append((doc_id, size, content, unique, shared.tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), batch.schema.types)], batch.schema.names)


def _prefixes(counts: np.ndarray, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, as many as its size asks for, and a hash of them and the size."""
    for batch in batches:
        rows = []
        for size, unique, data in zip(*(batch.column(c).to_pylist() for c in ("n_shingles", "n_unique", "shingles"))):
            own = np.frombuffer(data, np.uint64)
            rare = own[np.argsort(estimated_counts(counts, own), kind="stable")]
            prefix = rare[:_prefix_length(size, percent) - unique]
            rows.append((_total(np.append(prefix, np.uint64(size))), prefix.view(np.int64)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), batch.column("doc_id"), batch.column("n_shingles"),
                 *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.list_(pa.int64()))))],
                ["content", "doc_id", "n_shingles", "prefix_group", "prefix"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    values = np.concatenate([*left, *right])
    owners = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    code = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    shared = np.bincount(code, minlength=1)[code] > 1
    code, owners = np.unique(code[shared], return_inverse=True)[1], owners[shared]
    total = np.zeros((len(left), len(right)), np.float32)
    cuts = np.searchsorted(code, np.arange(0, (code[-1] if len(code) else 0) + COLUMNS_AT_ONCE + 1, COLUMNS_AT_ONCE))
    for start, stop in zip(cuts[:-1], cuts[1:]):
        part = np.zeros((len(left) + len(right), COLUMNS_AT_ONCE), np.float32)
        part[owners[start:stop], code[start:stop] % COLUMNS_AT_ONCE] = 1
        total += part[:len(left)] @ part[len(left):].T
    return total.astype(np.int64)


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect everything that ``linked`` (rows by columns) connects: fewer than rows plus columns."""
    rows_left, columns_left, links = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool), []
    for first in range(linked.shape[0]):
        queue = [(first, True)] if rows_left[first] else []
        rows_left[first] = False
        while queue:
            at, is_row = queue.pop()
            left = columns_left if is_row else rows_left
            found = np.flatnonzero((linked[at] if is_row else linked[:, at]) & left)
            left[found] = False
            links += [(at, int(x)) if is_row else (int(x), at) for x in found]
            queue += [(int(x), not is_row) for x in found]
    return links


def _links(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links within one block, or between the two blocks of a pair."""
        block = block.drop_duplicates("content")
        low = block[block["side"] == block["low"]]
        high = block[block["side"] == block["high"]]
        sets = [[np.frombuffer(s, np.uint64) for s in part["shingles"]] for part in (low, high)]
        size = [part["n_shingles"].to_numpy() for part in (low, high)]
        if not (size[0].size and size[1].size):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        both = overlaps(*sets)
        union = size[0][:, None] + size[1][None, :] - both
        links = np.array(_spanning_links(100 * both >= percent * union), np.int64).reshape(-1, 2)
        found = pd.DataFrame({"a": low["content"].to_numpy()[links[:, 0]], "b": high["content"].to_numpy()[links[:, 1]]})
        return found[found["a"] != found["b"]]

    return compare


def _sketch_bits(texts: DataFrame) -> int:
    """About two cells a word, from the texts' bytes, within the limits of what a task can hold."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(SEGMENT_BITS, round(math.log2(size / 3 + 1))), MAX_SKETCH_BITS)


def _group_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all groups which share a prefix shingle and are near enough in size to match.

    ``entries`` hold ``(shingle, size, prefix_group)``.  Groups of one size are
    paired with the first of them, and that one with the first of the next
    smaller size.  If these two sizes are too far apart, so are all across the
    gap; a shared passage then doesn't join short texts with long ones.
    """
    sizes = entries.groupBy("shingle", "size").agg(F.min("prefix_group").alias("a"), F.max("prefix_group").alias("_last"))
    by_size = Window.partitionBy("shingle").orderBy("size")
    sizes = sizes.withColumn("b", F.when(100 * F.lag("size").over(by_size) >= percent * F.col("size"), F.lag("a").over(by_size)))
    sizes = stored(sizes.filter("b is not null or a < _last"), "near")
    alike = entries.join(sizes.filter("a < _last").select("shingle", "size", "a"), ["shingle", "size"])
    return alike.select("a", F.col("prefix_group").alias("b")).unionByName(sizes.filter("b is not null").select("a", "b"))


Batches = Iterator[pa.RecordBatch]


def _members(chosen: DataFrame, rows: DataFrame, keys: list[str], refined: Callable[[Batches], Batches]) -> DataFrame:
    """``refined`` ``rows`` whose keys ``chosen`` holds, and a few others, told apart by a small broadcast table before anything is shuffled."""
    hashed = lambda df: df.select("*", F.xxhash64(*keys).alias("_key"))
    twice = lambda batches: (np.repeat(np.asarray(batch.column("_key")).view(np.uint64), 2) for batch in batches)
    bits, names = repeated_hashes(hashed(chosen).select("_key"), twice, 1, MEMBER_BITS), rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = is_repeated(bits.value, np.asarray(batch.column("_key")).view(np.uint64), 1, MEMBER_BITS)
            yield batch.filter(pa.array(found)).select(names)

    return hashed(rows).mapInArrow(lambda batches: refined(keep(batches)), rows.schema)


def near_duplicate_groups(documents: DataFrame, percent: int = 75, sketch_bits: int | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents (doc_id, text)``.

    Two documents are linked when their shingles overlap by ``percent`` or
    more (intersection over union); ``component_id`` is the smallest
    ``doc_id`` that a document reaches through links.  Letters A-Z count as
    a-z.  A text of fewer than five words has its whole sequence as its only
    shingle.  A null, empty or blank text has no shingles and no links; so has
    a row without ``doc_id``, whose component is null.  Other columns are
    ignored.

    No link is missed: candidates follow from the prefix rule alone, without
    caps.  Equal texts are compared once.  A group of near copies is split
    into blocks of 1024 texts whose pairs are compared in separate tasks, each
    of which returns only as many links as connect its texts.

    The sketches that sort out shingles without a partner have ``2**sketch_bits``
    bits; by default about two for each word, up to ``2**MAX_SKETCH_BITS``.  With
    fewer, results stay the same but more documents are compared.
    """
    docs = documents.select(F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text"),
                            F.col("doc_id").cast("long").alias("doc_id"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            yield shingle_sets(batch.column("text"))[0]

    sketch_bits = sketch_bits or _sketch_bits(docs)
    bits = repeated_hashes(docs.select("text"), shingles, 1, sketch_bits)
    sets = stored(docs.mapInArrow(lambda batches: _describe(bits.value, sketch_bits, percent, batches), SETS_SCHEMA), "near")

    def shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for data in batch.column("shingles"):
                yield np.frombuffer(data.as_buffer(), np.uint64)

    likely = sets.filter("shingles is not null")
    left = repeated_hashes(likely.select("shingles"), shared_shingles, 1, sketch_bits)
    # Refined within the function that uses the rows: a second one in a task would need a second Python process.
    refined = lambda batches: _refine(left.value, sketch_bits, percent, batches)
    counts = hash_counts(likely, lambda batches: shared_shingles(refined(batches)))
    prefixes = likely.mapInArrow(lambda batches: _prefixes(counts.value, percent, refined(batches)), PREFIX_SCHEMA)
    contents = stored(prefixes.groupBy("content").agg(F.min("doc_id").alias("holder"), *[F.first(c).alias(c) for c in ("n_shingles", "prefix_group", "prefix")]), "near")
    entries = contents.select(F.explode("prefix").alias("shingle"), F.col("n_shingles").alias("size"), "prefix_group").distinct()
    candidates = stored(connected_components(_group_pairs(entries, percent)), "near")

    placed = stored(contents.join(candidates, F.col("prefix_group") == F.col("node"), "left")
                    .select("content", "holder", F.coalesce("component", "prefix_group").alias("candidate")), "near")
    blocks = placed.groupBy("candidate").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = stored(blocks.select("candidate", F.ceil(F.col("_n") / BLOCK).cast("int").alias("blocks")), "near")
    sided = (placed.join(blocks, "candidate")
             .withColumn("side", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("candidate", "content", F.col("holder").alias("doc_id"), "side",
                     F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    sided = stored(sided, "near")
    held = _members(sided, likely, ["content", "doc_id"], refined)
    compared = held.join(sided, ["content", "doc_id"])
    links = connected_components(compared.groupBy("candidate", "low", "high").applyInPandas(_links(percent), "a long, b long"))

    linked = stored(links.select(F.col("node").alias("_content"), "component"), "near")
    members = (sets.select("doc_id", "n_shingles", "content")
               .join(linked, F.col("content") == F.col("_content"), "left")
               .withColumn("component", F.coalesce("component", "content")))
    smallest = stored(members.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "near")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return members.join(smallest, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))
