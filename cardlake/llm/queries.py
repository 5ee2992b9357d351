"""Jobs over the landed ``documents`` and ``conversations`` tables: one operator each, with production settings."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.config import work_path
from cardlake.llm.archives import read_archive, write_archive
from cardlake.llm.chat import format_conversations, read_turns, unescape
from cardlake.llm.credentials import LEARNED, find_secrets
from cardlake.llm.decontamination import find_benchmark_items
from cardlake.llm.language import fit_languages, language_of
from cardlake.llm.lines import drop_repeated_lines
from cardlake.llm.manifest import FIELDS, fold_proof, leaf_digest, merkle_proofs, proof_digest
from cardlake.llm.near_duplicates import near_duplicate_groups
from cardlake.llm.packing import pack_pieces, token_pieces
from cardlake.llm.passages import remove_repeated_passages
from cardlake.llm.quality import judge_quality
from cardlake.llm.resampling import resample
from cardlake.llm.token_counts import recount_tokens

TOKENIZER = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of each document once repeated passages are gone, as a digest."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left of each document once shared lines are gone, as a digest."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), tokenizer_path())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, from which no language model learns."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, and whether it is near enough to be believed."""
    docs = _table(spark, data_dir, "documents")
    learned_from = docs.filter(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))).select("doc_id", "text", "lang")
    found = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        language_of(fit_languages(learned_from), F.col("text")).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.accepted")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts of the fixed patterns' matches, their digest, and all spans."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of each document."""
    return judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each formatted conversation, read back: digests of its turns and of the text under its loss mask."""
    def read_back(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss):
            turns, data = read_turns(text), text.encode()
            masked = "".join(unescape(data[s["start"]:s["start"] + s["length"]].decode()) for s in spans)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(masked),
                         hashlib.sha256(masked.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    digest = F.pandas_udf(read_back, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return format_conversations(conversations).select("conv_id", digest("formatted", "loss").alias("_d")).select("conv_id", "_d.*")


def revised_token_counts(revisions: DataFrame) -> DataFrame:
    """Token counts of each document before and after its edits."""
    return recount_tokens(revisions, tokenizer_path(RANKS)).drop("text")


def received_documents(documents: DataFrame) -> DataFrame:
    """The manifest of ``documents``, and whether the texts that were ``received`` belong to it."""
    sent = [F.col(c) for c in FIELDS]
    leaves = documents.select("doc_id", "lang", leaf_digest(sent).alias("leaf"),
                              leaf_digest([*sent[:-1], F.col("received")]).alias("received_leaf"))
    found = merkle_proofs(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                                         fold_proof(F.col("received_leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, as they are read back from them."""
    index = write_archive(_table(spark, data_dir, "pages"), work_path(spark, "archive"))
    return read_archive(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts, and every document's score."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
