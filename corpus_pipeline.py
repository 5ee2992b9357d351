"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` over what the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.decontamination import drop_contaminated
from cardlake.llm.language import fit_languages, language_of
from cardlake.llm.lines import drop_repeated_lines
from cardlake.llm.near_duplicates import near_duplicate_groups
from cardlake.llm.packing import pack_pieces, token_pieces
from cardlake.llm.queries import tokenizer_path


def whole_row(docs: DataFrame) -> Column:
    """All columns in one, so that those of a stage never clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble none of the labelled languages; ``lang`` becomes the predicted one.

    Texts that are null or have no letter go too.  If no document is labelled,
    no language is known that a document could differ from, and all stay.
    """
    model = fit_languages(docs)
    if not len(model.value["names"]):
        return docs
    found = docs.select(whole_row(docs).alias("doc"), language_of(model, F.col("text")).alias("found")).filter("found.accepted")
    return found.select(*[(F.col("found.lang") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns])


def unshared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that many documents share in one of them only."""
    others = whole_row(docs.drop("text", "n_chars")).alias("doc")
    kept = drop_repeated_lines(docs.select(others, "doc_id", "text")).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(*[F.col(c) if c in ("text", "n_chars") else F.col("doc")[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: of those with the smallest id, or of all if none has an id.

    Rows are told apart by id and text together.  So a row that was landed twice
    is kept once, different texts with the same id are judged each on its own,
    and rows without an id are compared like all others.  Texts without a word
    have no near copies; only their repeated rows are dropped.
    """
    rows = docs.select(whole_row(docs).alias("doc"), "doc_id", F.xxhash64("doc_id", "text").alias("row"))
    groups = near_duplicate_groups(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")).distinct()
    groups = stored(groups.select(F.col("doc_id").alias("row"), "component_id"), "pipeline")
    counted = rows.groupBy("doc_id", "row").agg(F.count(F.lit(1)).alias("n"))
    members = stored(counted.join(groups, "row"), "pipeline")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    chosen = stored(members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias("chosen")), "pipeline")
    marked = stored(members.join(chosen, F.col("row") == F.col("chosen"), "left").filter("chosen is null or n > 1")
                    .select(F.col("row").alias("marked"), "chosen"), "pipeline")
    joined = rows.join(marked, F.col("row") == F.col("marked"), "left")
    single = joined.filter("marked is null").select("doc.*")
    repeated = joined.filter("chosen is not null").groupBy("row").agg(F.min_by("doc", F.to_json("doc")).alias("doc")).select("doc.*")
    return single.unionByName(repeated)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the pieces of all documents in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_path()).select("doc_id", "piece", "start", "length"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unshared_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
