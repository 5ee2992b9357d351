"""A Merkle manifest of a dataset: one digest for all, and a proof for each document.

Every document is a leaf.  The leaves of a group, such as a language, form a
tree whose nodes are hashed in runs of neighbours; the roots of all groups form
one more tree.  Whoever knows the top digest can check a single document with
the digests beside its path, and nobody can alter a document unnoticed.

Each level is a table with one row for every node.  Window functions with fixed
offsets fetch a node's siblings, and the first node of each run hashes their
parent.  Trees of billions of leaves need about ten levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.order import numbered

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows look alike; ``-`` stands for a null."""
    written = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The top digest that follows from a leaf and the siblings of its path."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One SHA-256 of all siblings, from the leaf's own up to the top."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with the digests left and right of each one in its run, from fixed offsets that the run's ends mask."""
    slot, run = F.pmod("_index", F.lit(fan_out)), F.floor(F.col("_index") / fan_out)
    length = F.least(F.lit(fan_out), F.col("_size") - run * fan_out)
    beside = Window.partitionBy("_tree", "_run").orderBy("_index")
    before = [F.when(slot >= k, F.lag("_digest", k).over(beside)) for k in range(fan_out - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("_digest", k).over(beside)) for k in range(1, fan_out)]
    return nodes.withColumn("_run", run).select(
        "*", F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")).alias("_beside"))


def _grow(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """Every level of all trees, from ``leaves (_tree, _index, _size, _digest)`` to one node for each tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("_size")).first()[0] or 0) > 1:
        hashed = F.sha2(F.concat("_beside.before", "_digest", "_beside.after"), 256)
        parents = _with_siblings(levels[-1].select("_tree", "_index", "_size", "_digest"), fan_out).filter(F.pmod("_index", F.lit(fan_out)) == 0)
        levels.append(stored(parents.select(
            "_tree", F.col("_run").alias("_index"), F.ceil(F.col("_size") / fan_out).alias("_size"),
            F.when(F.col("_size") > 1, hashed).otherwise(F.col("_digest")).alias("_digest")), "manifest"))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """The first of ``levels`` with ``_above``: what ``tops (_tree, _above)`` hold, with the siblings of each level put before its proof."""
    above = levels[-1].join(tops, "_tree")
    for nodes in reversed(levels[:-1]):
        parents = above.select(F.col("_tree").alias("_parent_tree"), F.col("_index").alias("_parent"), "_above")
        joined = _with_siblings(nodes, fan_out).join(parents, (F.col("_tree") == F.col("_parent_tree")) & (F.col("_run") == F.col("_parent")))
        proof = F.when(F.col("_size") > 1, F.concat(F.array("_beside"), "_above.proof")).otherwise(F.col("_above.proof"))
        above = joined.select(*nodes.columns, F.col("_above").withField("proof", proof).alias("_above"))
    return above


def merkle_proofs(leaves: DataFrame, group: str = "lang", order: str = "doc_id", fan_out: int = 8) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` added.

    ``leaf`` holds each row's digest.  The rows of a ``group`` are ordered by
    ``order``, ties by ``leaf``.  While a level has more than one node, each run
    of ``fan_out`` neighbours, or fewer at the end, becomes the SHA-256 of their
    digests as text.  What remains is the group's ``subroot``.  The subroots,
    ordered by group, make up ``root`` in the same way.  ``proof`` lists the
    digests before and after each node on the way from the leaf to the root,
    for ``fold_proof``.

    A null group is a group of its own, before all others; null ``order``
    values come first.  Repeated rows are leaves of their own.  An empty table
    has no root and gives no rows.  Other columns are kept; those named like an
    added one are replaced.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = stored(leaves.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(order).alias("_order"), F.col("leaf").alias("_digest"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("_tree")), "manifest")
    placed = stored(numbered(rows, "_tree", [F.col("_order"), F.col("_digest")]).drop("_order"), "manifest")
    levels = _grow(placed, fan_out)

    subroots = stored(levels[-1].select(F.lit("all").alias("_all"), F.col("_tree").alias("_group"), "_digest"), "manifest")
    upper = _grow(stored(numbered(subroots, "_all", [F.col("_group")]).withColumnRenamed("_all", "_tree"), "manifest"), fan_out)
    root = upper[-1].select("_tree", F.struct(F.col("_digest").alias("root"), F.array().cast(PROOF).alias("proof")).alias("_above"))
    tops = _descend(upper, root, fan_out).select(
        F.col("_group").alias("_tree"), F.col("_above").withField("subroot", F.col("_digest")).alias("_above"))
    found = _descend(levels, stored(tops, "manifest"), fan_out)
    return found.select(*[F.col("_row")[c].alias(c) for c in names], "_above.subroot", "_above.root", "_above.proof")
