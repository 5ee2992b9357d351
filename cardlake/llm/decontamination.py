"""Search for benchmark items inside documents.

A document contains an item when it has ``percent`` or more of the item's
distinct five-word shingles.  A shorter item is one shingle of its own length.
Then the document must also have at least one of the item's few smallest shingle
hashes, a MinHash sketch whose length depends on the size of the item.  Items
are partitioned by size, so that one length serves each partition.  Documents
that share a sketched hash with an item are candidates; the whole shingle sets
decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.shingles import bound, lowered, ngrams, word_hashes

SHINGLE = 5


def _shingles_of_items(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles`` and ``length``, their number of words: five, or all words of a shorter text."""
    hashed = rows.withColumn("_w", word_hashes(lowered(F.col("text")))).withColumn("length", F.least(F.size("_w"), F.lit(SHINGLE)))
    found = ngrams(F.col("_w"), SHINGLE)
    for length in range(1, SHINGLE):
        found = F.when(F.col("length") == length, ngrams(F.col("_w"), length)).otherwise(found)
    return hashed.withColumn("shingles", F.array_distinct(found)).drop("text", "_w")


def _with_shingles(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``text`` by ``shingles``, the distinct shingles of each of ``lengths`` words."""
    def of_each_length(hashes: Column) -> Column:
        return F.concat(*[ngrams(hashes, length) for length in lengths])

    return rows.withColumn("shingles", F.array_distinct(bound(word_hashes(lowered(F.col("text"))), of_each_length))).drop("text")


def _contained(documents: DataFrame, benchmark: DataFrame, percent: int) -> DataFrame:
    """``(_key, doc_id, item_id, n_shingles, n_contained)``; ``_key`` hashes id and text of the document."""
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    items = _shingles_of_items(benchmark.select("item_id", "text").distinct()).filter(F.size("shingles") > 0)
    items = stored(items.withColumn("shingles", F.array_sort("shingles"))
                   .withColumn("_item", F.xxhash64("item_id", "shingles")), "decontamination")
    lengths = sorted({SHINGLE, *(r.length for r in items.select("length").distinct().collect())})
    items = items.drop("length")
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1).cast("int") - 1
    length = largest - F.ceil(largest * F.lit(percent) / 100).cast("int") + 1
    sketch = stored(items.select("_item", F.explode(F.slice("shingles", F.lit(1), length)).alias("hash")), "decontamination")
    found = (_with_shingles(docs.select("_key", "text"), lengths).select("_key", F.explode_outer("shingles").alias("hash"))
             .join(sketch, "hash").select("_key", "_item").distinct())
    pairs = stored(found, "decontamination").join(items.withColumnRenamed("shingles", "_wanted"), "_item")
    checked = _with_shingles(docs.join(pairs, "_key"), lengths)
    return (checked.select("_key", "doc_id", "item_id", F.size("_wanted").cast("long").alias("n_shingles"),
                           F.size(F.array_intersect("shingles", "_wanted")).cast("long").alias("n_contained"))
            .filter(100 * F.col("n_contained") >= percent * F.col("n_shingles")))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_contained)`` for every item that a document contains.

    Letters A-Z count as a-z.  An item of fewer than five words is contained if
    all its words follow each other in the document, so a single common word is
    found in many.  Null, empty and blank items are never found.  Each of
    several rows with the same ids is reported if it contains the item.  Other
    columns are ignored.
    """
    return _contained(documents, benchmark, percent).drop("_key")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` without the rows that contain a benchmark item; all columns are kept."""
    found = stored(_contained(documents, benchmark, percent).select(F.col("_key").alias("_found")).distinct(), "decontamination")
    return (documents.join(found, F.xxhash64(documents["doc_id"], documents["text"]) == found["_found"], "left")
            .filter(found["_found"].isNull()).select(*[documents[f"`{c}`"] for c in documents.columns]))
