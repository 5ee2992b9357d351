"""Language identification: held-out accuracy, rejection and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import language
from cardlake.llm.language import fit_languages, language_of, ngram_counts


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_languages(docs.filter(~held_out))
    got = docs.filter(held_out).select("lang", language_of(model, F.col("text")).alias("p")).select("lang", "p.*").toPandas()
    got.columns = ["true", "lang", "score", "accepted"]
    assert len(got) > 200 and (got["true"] == got["lang"]).mean() > 0.97
    assert got["accepted"].mean() > 0.99
    assert got["score"].between(0, 1).all()

    odd = [(1, None), (2, ""), (3, "123 -- 456"), (4, "Съешь же ещё этих мягких французских булок да выпей чаю " * 5), (5, "😀".encode("utf-16", "surrogatepass").decode("utf-16"))]
    rows = spark.createDataFrame([(i, t, "keep") for i, t in odd], "doc_id long, text string, accepted string")
    found = {r.doc_id: r.p for r in rows.select("doc_id", language_of(model, F.col("text")).alias("p")).collect()}
    assert all(found[i].lang == "und" and found[i].score == 0 and not found[i].accepted for i in (1, 2, 3, 5))
    assert not found[4].accepted and found[4].lang != "und"


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    row = spark.createDataFrame([("some text",)], "text string").select(language_of(fit_languages(none), F.col("text")).alias("p")).first()
    assert row.p.lang == "und" and not row.p.accepted


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Ein längerer Text, der in Teilen gezählt wird! " * 7
    whole = ngram_counts(text)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 50)
    assert np.abs(ngram_counts(text) - whole).sum() <= 0
