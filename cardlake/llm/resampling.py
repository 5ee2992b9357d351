"""Draws documents that resemble a target text collection.

Documents and target texts are bags of hashed word n-grams.  A hash bucket's
gain says how much more common it is in the target; a document's weight is the
mean gain of its n-grams.  With random noise of the right shape added, taking
the highest scores draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.order import numbered
from cardlake.llm.text import slices, text_buffers

# ASCII letters as lower case, digits and all bytes of other scripts belong to words; the rest separates them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FEATURES_SCHEMA = "doc_id long, n_words long, buckets binary"


def _ngram_buckets(text: bytes, patterns: list, buckets: int) -> np.ndarray:
    """The bucket of every n-gram of a text whose words are separated by single spaces."""
    found = (crc32(match[0]) for pattern in patterns for match in pattern.finditer(text, overlapped=True))
    return np.fromiter(found, np.uint32) % np.uint32(buckets)


def _features(documents: DataFrame, max_ngram: int, buckets: int) -> DataFrame:
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        patterns = [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(max_ngram)]
        for batch in slices(batches, "text"):
            data, bounds = text_buffers(batch.column("text"))
            texts = [b" ".join(data[start:stop].tobytes().translate(WORD_BYTES).split()) for start, stop in zip(bounds[:-1], bounds[1:])]
            found = [_ngram_buckets(text, patterns, buckets).astype(kind).tobytes() for text in texts]
            words = [text.count(b" ") + 1 if text else 0 for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(found, pa.binary())],
                                             ["doc_id", "n_words", "buckets"])

    return documents.mapInArrow(count, FEATURES_SCHEMA)


def _values(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and each row's bounds among them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return values.view(kind), (bounds - bounds[0]) // kind.itemsize


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams fall in each bucket: one number for each bucket, whatever the input."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_values(batch.column("buckets"), kind)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    corpus_all, target_all, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (corpus_all + buckets) / ((s + 1.0) * (target_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = np.min_scalar_type(len(gains) - 1)
    held = features.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = _values(batch.column("buckets"), kind)
            sums = np.diff(np.concatenate([[0], np.cumsum(held.value[values])])[bounds])
            counts = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(counts, pa.int64()), pa.array(sums // np.maximum(counts, 1), pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_ngram: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``documents (doc_id, text)``.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred
    are drawn, rounded down; ``rank`` numbers them from 1, highest score first,
    ties by smaller ``doc_id``, and is null for all others.  ``n_features`` counts
    the n-grams of 1 to ``max_ngram`` words, repeats included.  Equal seeds give
    equal draws.

    A null or empty text has no words and weight 0.  A null ``doc_id`` draws its
    noise as an empty one and wins ties.  Repeated rows each take part.  ``target``
    needs ``text`` only; without any text in it, all n-grams gain alike by their
    rarity.  Other columns are ignored.

    Texts are split once; the hashes that are stored of them take two bytes a
    word with up to 65,536 buckets.
    """
    features = stored(_features(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), max_ngram, buckets), "resampling")
    wanted = _features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), max_ngram, buckets)
    weighed = _weights(features, bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets)))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / (1 << 32))))
    scored = stored(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                   (F.col("n_words") >= min_words).alias("_eligible")), "resampling")
    placed = numbered(scored, "_eligible", [-F.col("score"), F.col("doc_id")])
    rank = F.when(F.col("_eligible") & (F.col("_index") < F.floor(F.col("_size") * percent / 100)), F.col("_index") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
