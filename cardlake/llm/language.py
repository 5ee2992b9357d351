"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character n-grams, weighted by TF-IDF and scaled
to length one.  Each language's sampled texts are clustered; a new text gets
the language of the centroid with the highest cosine.  It is rejected when even
that centroid is farther away than the sampled texts of its length ever were,
with room to spare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.text import return_memory

BUCKETS = 4096
LENGTHS = 24
CHARS_AT_ONCE = 1 << 20
NO_LANGUAGE = "und"
# Similarity that long texts easily reach: lengths with few samples ask for no more.
USUAL = 0.7
# Texts with fewer n-grams say too little to be rejected.
SHORT = 16
_TABLES: dict[str, np.ndarray] = {}


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams (one to three characters) occur; all zero for a text without letters.

    Runs of anything but letters count as one space.  Long texts are taken in
    parts that overlap by two characters.
    """
    if "letter" not in _TABLES:
        _TABLES["letter"] = np.array([chr(i).isalpha() for i in range(0x110000)])
    total, before = np.zeros(BUCKETS, np.int64), np.array([32], np.uint32)
    found = False
    for start in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[start:start + CHARS_AT_ONCE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _TABLES["letter"][codes]
        found |= bool(letters.any())
        codes = np.concatenate([before, np.where(letters, codes, 32).astype(np.uint32)])
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        grams = codes * np.uint32(0x9E3779B1)
        for size in (1, 2, 3):
            if size > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[size - 1:]
            own = grams * np.uint32(0xC2B2AE3D)
            fresh = own[max(0, len(before) - size + 1):] if start else own
            total += np.bincount(fresh >> np.uint32(20), minlength=BUCKETS)
        before = codes[-2:]
    return total if found else np.zeros(BUCKETS, np.int64)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int64), LENGTHS - 1)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` centroids at most of unit vectors, by cosine; the first ones are far from each other."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(labelled: DataFrame, sample: int = 400, clusters: int = 4) -> Broadcast:
    """Learn centroids from ``labelled (doc_id, text, lang)`` and broadcast them.

    About ``sample`` texts of each language are used, chosen by a hash of
    ``doc_id``; rows without ``lang`` or without a letter are left out.  The
    model takes 16 kB for each of the ``clusters`` centroids of a language.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    shares = stored(rows.groupBy("lang").agg((F.lit(sample) / F.count(F.lit(1))).alias("_share"))
                    .withColumnRenamed("lang", "_lang"), "language")
    chosen = (rows.join(shares, F.col("lang") == F.col("_lang"))
              .filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < 1_000_000 * F.col("_share")))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = [ngram_counts(text).astype("<i4").tobytes() for text in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "counts": counts})
        return_memory()

    counted = stored(chosen.select("text", "lang").mapInPandas(count, "lang string, counts binary"), "language")

    def document_frequency(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for frame in frames:
            for data in frame["counts"]:
                total += np.frombuffer(data, "<i4") > 0
                rows += 1
        yield pd.DataFrame({"rows": [rows], "found": [total.tobytes()]})

    parts = counted.mapInPandas(document_frequency, "rows long, found binary").collect()
    texts = sum(part.rows for part in parts)
    frequency = sum((np.frombuffer(part.found, np.int64) for part in parts), np.zeros(BUCKETS, np.int64))
    idf = np.log((1 + texts) / (1 + frequency)).astype(np.float32) + np.float32(0.1)

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(data, "<i4") for data in frame.sort_values("counts")["counts"]])
        vectors = _vectors(counts, idf)
        centroids = cluster(vectors, clusters)
        similarity, length = (vectors @ centroids.T).max(axis=1), _length_class(counts)
        lowest = [float(similarity[abs(length - i) <= 1].min(initial=USUAL)) for i in range(LENGTHS)]
        return pd.DataFrame({"lang": [frame["lang"].iloc[0]], "centroids": [centroids.astype("<f4").tobytes()], "lowest": [lowest]})

    models = counted.groupBy("lang").applyInPandas(learn, "lang string, centroids binary, lowest array<double>").orderBy("lang").collect()
    centroids = [np.frombuffer(m.centroids, "<f4").reshape(-1, BUCKETS) for m in models]
    lowest = np.array([m.lowest for m in models]).reshape(-1, LENGTHS)
    return labelled.sparkSession.sparkContext.broadcast({
        "names": np.array([m.lang for m in models for _ in range(len(centroids[models.index(m)]))], object),
        "centroids": np.concatenate([np.zeros((0, BUCKETS), np.float32), *centroids]),
        "lowest": np.repeat(lowest, [len(c) for c in centroids], axis=0), "idf": idf})


def language_of(model: Broadcast, text: Column, slack: float = 0.5) -> Column:
    """``struct<lang, score, accepted>`` of a text.

    ``score`` is the cosine with the nearest centroid, 0 to 1.  ``accepted`` is
    false below ``slack`` times the lowest cosine that sampled texts of about
    the same length had; texts of a few letters are accepted.  A text that is null or has no letter is ``und``, with
    score 0, and rejected; so is every text if nothing was learned.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, found = model.value, []
        for start in range(0, len(texts), 256):
            counts = np.stack([ngram_counts(t or "") for t in texts.iloc[start:start + 256]])
            lang, score = np.full(len(counts), NO_LANGUAGE, object), np.zeros(len(counts))
            accepted, has_letter = np.zeros(len(counts), bool), counts.any(axis=1)
            if len(known["names"]) and has_letter.any():
                cosine = _vectors(counts[has_letter], known["idf"]) @ known["centroids"].T
                best = cosine.argmax(axis=1)
                score[has_letter] = np.clip(cosine.max(axis=1), 0, 1)
                lang[has_letter] = known["names"][best]
                least = slack * known["lowest"][best, _length_class(counts[has_letter])]
                accepted[has_letter] = (score[has_letter] >= least) | (counts[has_letter].sum(axis=1) < SHORT)
            found.append(pd.DataFrame({"lang": lang, "score": score, "accepted": accepted}))
        return_memory()
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang": [], "score": [], "accepted": []})

    # Else Spark predicts twice where a filter and a column use the same result.
    return F.pandas_udf(predict, "lang string, score double, accepted boolean").asNondeterministic()(text)
