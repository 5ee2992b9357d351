"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.shingles import BLANKS, bound, ngrams, word_hashes

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Ratio: what it counts, and of what.
RATIOS = {"symbols_per_word": ("n_symbols", "n_words"), "repeated_line_share": ("n_dup_lines", "n_lines"), "chars_per_word": ("word_chars", "n_words")}
# So many symbols, repeated lines or characters above a limit can be chance in a short text.
CHANCE = 2


def _covered_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more among the hashes ``windows`` of one text."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bound(bound(ordered, repeated), covered)) \
        .otherwise(F.lit(0).cast("long"))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts of every text: words, their characters, symbols, repeated lines and repeated words.

    A repeated line has a word and equals an earlier line; a repeated word lies
    in a run of eight words that the text has twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    found = documents.select("doc_id", "lang", "source", word_hashes(F.col("text")).alias("_w"),
                             F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
                             (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                             lines.alias("_lines"))
    return found.select("doc_id", "lang", "source", F.size("_w").cast("long").alias("n_words"), "word_chars", "n_symbols",
                         F.size("_lines").cast("long").alias("n_lines"),
                         (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                         bound(ngrams(F.col("_w"), WINDOW), _covered_words).alias("n_repeat_words"))


def judge_quality(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, spread: float = 4.0) -> DataFrame:
    """``text_measures`` of every row with ``base_failed`` and ``kept``.

    ``base_failed`` texts have fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of repeated words.  The others are compared
    with their language and source: a text is dropped if one of its ratios
    exceeds the group's upper quartile by more than ``spread`` times the distance
    between the quartiles.  Where the quartiles are equal, as for symbols in
    prose, the group's 90th percentile and its distance to them take their place.
    The quantiles come from KLL sketches, merged over all texts of the group that
    pass the base rules; null languages and sources form groups of their own.
    Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(text_measures(documents).select(
        "*", failed.alias("base_failed"), *[(F.col(n) / F.greatest(of, F.lit(1))).alias(name) for name, (n, of) in RATIOS.items()]), "quality")
    sketches = (measured.filter(~F.col("base_failed")).groupBy("lang", "source")
                .agg(*[F.kll_sketch_agg_double(name).alias(name) for name in RATIOS]))

    def limit(name: str) -> Column:
        low, high, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75, 0.9))
        return F.when(high > low, high + spread * (high - low)).otherwise(upper + spread * (upper - high)).alias(f"_{name}")

    limits = sketches.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                             *[limit(name) for name in RATIOS])
    joined = measured.join(stored(limits, "quality"), F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for name, (n, of) in RATIOS.items():
        usual = usual & (F.col(n) <= F.col(f"_{name}") * F.col(of) + CHANCE)
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).select(*measured.columns, "kept")
