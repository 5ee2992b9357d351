"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.shingles import BLANKS, bound, lowered


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z lower-cased."""
    return lowered(F.btrim(line, F.lit(BLANKS)))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``documents`` with shared lines removed from ``text``, and ``n_lines`` and ``n_dropped`` added.

    Lines whose key (see ``line_key``) has ``min_chars`` characters or more and
    occurs in ``min_documents`` documents or more stay only in the document
    with the smallest ``doc_id`` among them.  The other lines keep their order.
    A null or empty text is one empty line.  Rows without ``doc_id`` neither
    count as documents nor lose lines; rows with the same ``doc_id`` are one
    document.  All columns are kept; a column named like an added one is
    replaced.

    Only line hashes (128 bits) are shuffled for counting.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"),
                            F.coalesce("text", F.lit("")).alias("_text"), F.col("doc_id").alias("_doc"))
    rows = rows.withColumn("_hash", F.xxhash64("_text"))
    lines = (rows.filter("_doc is not null")
             .select("_doc", "_hash", F.posexplode(F.split("_text", "\n", -1)).alias("at", "line"))
             .select("_doc", "_hash", "at", line_key(F.col("line")).alias("key"))
             .filter(F.char_length("key") >= min_chars)
             .select("_doc", "_hash", "at", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(7), "key").alias("g")))
    lines = stored(lines, "lines")
    shared = (lines.select("h", "g", "_doc").distinct().groupBy("h", "g")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_doc").alias("_keeper"))
              .filter(F.col("_n") >= min_documents).select("h", "g", "_keeper"))
    dropped = (lines.join(stored(shared, "lines"), ["h", "g"]).filter("_doc != _keeper")
               .groupBy("_doc", "_hash").agg(F.collect_set("at").alias("_dropped")))
    dropped = stored(dropped, "lines")
    split = F.split("_text", "\n", -1)

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped")
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    added = {
        "text": F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(bound(split, without_dropped)),
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
    }
    joined = rows.join(dropped, ["_doc", "_hash"], "left")
    return joined.select(*[F.col("_row")[c].alias(c) for c in documents.columns if c not in added],
                         *[value.alias(name) for name, value in added.items()])
