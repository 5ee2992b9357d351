"""Merkle manifests against a plain recursive rewrite."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardlake.llm.manifest import FIELDS, fold_proof, leaf_digest, merkle_proofs, proof_digest
from cardlake.llm.queries import received_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root int, `a.b` int, _row int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fan_out):
    """The root, and for every node the siblings before and after it on each level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, node in enumerate(at):
            run = node // fan_out * fan_out
            proofs[i].append(("".join(nodes[run:node]), "".join(nodes[node + 1:run + fan_out])))
        nodes = [digest("".join(nodes[i:i + fan_out])) for i in range(0, len(nodes), fan_out)]
        at = [node // fan_out for node in at]
    return nodes[0], proofs


def plain_manifest(rows, fan_out):
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        groups.setdefault(lang, []).append((doc_id, leaf((doc_id, source, lang, n_chars, text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for lang in order:
        groups[lang].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[lang] = tree([own for _, own in groups[lang]], fan_out)
    root, upper = tree([trees[lang][0] for lang in order], fan_out)
    return sorted((str(doc_id), own, trees[lang][0], root, str(proof + upper[i]))
                  for i, lang in enumerate(order) for (doc_id, own), proof in zip(groups[lang], trees[lang][1]))


def with_leaves(spark, rows):
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], SCHEMA)
    return docs.withColumn("leaf", leaf_digest([F.col(c) for c in FIELDS]))


@pytest.mark.parametrize("fan_out", [2, 8])
def test_matches_plain_rewrite(spark, fan_out):
    rng = random.Random(5)
    rows = [(i, f"text {i} é", rng.choice(["en", "en", "en", "de", "zh", "é"]), rng.choice(["web", None]), i) for i in range(150)]
    rows += [(200, None, None, None, None), (None, "no id", "en", "web", 5), (None, "", "en", "web", 0), (201, "alone", "fr", "web", 5)]
    rows += [rows[3], rows[3], (3, "other text", rows[3][2], "web", 1), (202, "word " * 50_000, "de", "web", 250_000)]
    found = merkle_proofs(with_leaves(spark, rows), fan_out=fan_out)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "a.b", "_row", "leaf", "subroot", "root", "proof"]
    got = found.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn("sum", proof_digest(F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, str([tuple(p) for p in r.proof])) for r in got) == plain_manifest(rows, fan_out)
    assert all(r.folded == r.root for r in got)
    assert all(r["sum"] == digest("".join(before + after for before, after in r.proof)) for r in got)


def test_many_groups_and_a_group_of_copies(spark):
    rows = [(i, "t", f"l{i}", None, 1) for i in range(20)] + [(7, "copy", "en", None, 4)] * 70
    got = merkle_proofs(with_leaves(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, str([tuple(p) for p in r.proof])) for r in got) == plain_manifest(rows, 8)


def test_empty_table_and_single_document(spark):
    assert merkle_proofs(with_leaves(spark, [])).collect() == []
    only, = merkle_proofs(with_leaves(spark, [(1, "a", "en", "s", 1)])).collect()
    assert only.leaf == only.subroot == only.root and only.proof == []


def test_altered_documents_do_not_verify(spark):
    rows = [(i, "Some Text" if i % 2 else "some text", "en", "web", 9) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    checked = received_documents(docs.withColumn("received", F.when(F.col("doc_id") < 10, F.lower("text")).otherwise(F.col("text")))).collect()
    assert {r.doc_id for r in checked if not r.verified} == {1, 3, 5, 7, 9}
    assert all((r.folded_root == r.root) == r.verified for r in checked)
