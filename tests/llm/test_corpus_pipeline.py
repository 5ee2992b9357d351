"""Stages from raw documents to packed sequences.  All texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_languages, one_of_each_group, run, unshared_lines, without_benchmark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the bank lends money to people who want to buy a house and pays interest on what they save every month"
GERMAN = "die bank verleiht geld an leute die ein haus kaufen wollen und zahlt zinsen auf das was sie jeden monat sparen"


def made_up_documents(spark):
    shuffled = lambda words, i: " ".join(words.split()[i % 7:] + words.split()[:i % 7] + [f"x{i}"])
    rows = [(i, shuffled(ENGLISH, i), "en", "web", 0) for i in range(40)] + [(100 + i, shuffled(GERMAN, i), "de", "web", 0) for i in range(40)]
    return spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", "en", "web", 0), (902, "12 34", None, "web", 5)], SCHEMA)


def with_extras(docs):
    """Columns whose names or types could get in a stage's way."""
    return docs.select("*", F.lit(1).alias("_found"), F.lit(2).alias("row"), F.lit(3).alias("doc"), F.lit(4).alias("a.b"),
                       F.create_map(F.lit("k"), F.col("doc_id")).alias("found"))


@pytest.fixture
def data_dir(spark, tmp_path):
    made_up_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "die bank verleiht geld an leute die ein haus kaufen"), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_languages_are_set_and_unlabelled_corpora_stay_whole(spark):
    docs = made_up_documents(spark)
    kept = {r.doc_id: r.lang for r in known_languages(spark, docs.withColumn("lang", F.when(F.col("doc_id") % 4 != 0, F.col("lang"))), "").collect()}
    assert kept == {**{i: "en" for i in range(40)}, **{100 + i: "de" for i in range(40)}}
    assert known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == docs.count()


def test_each_text_is_predicted_once(spark):
    plan = known_languages(spark, made_up_documents(spark), "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_stages_keep_other_columns_and_take_empty_tables(spark, data_dir):
    docs = with_extras(made_up_documents(spark))
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        assert all(r.found == {"k": r.doc_id} and (r._found, r.row, r.doc, r["a.b"]) == (1, 2, 3, 4) for r in kept.collect())
        assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_lines_and_benchmark_items(spark, data_dir):
    shared = spark.createDataFrame([(1, "a line that both have\nown one", "en", "s", 0), (2, "a line that both have\nown two", "en", "s", 0)], SCHEMA)
    assert {(r.doc_id, r.text, r.n_chars) for r in unshared_lines(spark, shared, "").collect()} == {(1, "a line that both have\nown one", 29), (2, "own two", 7)}
    left = {r.doc_id for r in without_benchmark(spark, made_up_documents(spark), data_dir).collect()}
    assert left >= {*range(40), 900, 901, 902} and 100 not in left


def test_whole_run(spark, data_dir):
    placed = run(spark, data_dir).collect()
    assert placed and {r.doc_id for r in placed} <= {*range(40), *range(100, 140)} and len({r.sequence_id for r in placed}) == 1


def test_one_row_of_each_group_of_near_copies(spark):
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a"), "x"), (1, text("a"), "x"), (1, text("a"), "y"),     # landed three times
            (2, text("a") + " more", "x"), (None, text("a"), "x"),             # near copies of it
            (1, text("b"), "x"), (3, text("b"), "x"), (2, text("c"), "x"),     # other texts with the same ids
            (5, text("f"), "x"), (5, text("f") + " more", "x"),                # two versions with one id
            (None, text("d"), "x"), (None, text("d"), "x"), (None, text("d") + " more", "x"), (None, text("e"), "x"),
            (7, None, "x"), (7, None, "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, (r.text or " ")[0], r.source) for r in kept.collect()), key=str)
    assert found == sorted([(1, "a", "x"), (1, "b", "x"), (2, "c", "x"), (5, "f", "x"), (None, "d", "x"), (None, "e", "x"),
                            (7, " ", "x"), (8, " ", "x")], key=str)
