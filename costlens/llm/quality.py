"""Quality rules: a few counts of each text and a hashed n-gram likelihood ratio.

Words and pairs of neighbouring words are hashed into buckets. Bucket
frequencies of trusted documents and of the whole corpus give two multinomials;
a text's score is the mean log ratio of the two over its n-grams, so its
length does not matter. Every document is kept or not by one fixed threshold.
All of it is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
# Lowest mean log ratio of a document that is kept.
MIN_SCORE = -0.085
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for NULL."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def same(p: Column, q: Column) -> Column:
        return F.coalesce(p == q, F.lit(False))

    def starts_of(pairs: Column) -> Column:
        near = lambda p, j: same(p["h"], F.get(pairs, j + 1)["h"]) | (j > 0) & same(p["h"], F.get(pairs, j - 1)["h"])
        return F.array_sort(F.array_compact(F.transform(pairs, lambda p, j: F.when(near(p, j), p["i"]))))

    def count(hashes: Column) -> Column:
        """Windows are sorted with their places only if their hash shares its last six bits with a repeated one."""
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
        repeated = lambda s: F.transform(s, lambda h, j: F.when(same(h, F.get(s, j + 1)), bit(h)).otherwise(F.lit(0).cast("long")))
        mask = F.aggregate(bound(F.sort_array(hashes), repeated), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

        def placed(m: Column) -> Column:
            some = F.transform(hashes, lambda h, i: F.when(m.bitwiseAND(bit(h)) != 0, F.struct(h.alias("h"), i.alias("i"))))
            return F.when(m == 0, F.lit(0)).otherwise(bound(bound(F.sort_array(F.array_compact(some)), starts_of), covered))

        return bound(mask, placed)

    return bound(windows, count)


def features_of(words: Column, buckets: int) -> Column:
    """Buckets of the words and of the pairs of neighbours."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    pairs = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(buckets)).cast("int"))
    return F.concat(single, pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: by bucket, the log of its share in trusted documents over its share in all.

    Counts cover every document and are smoothed by one. Documents are
    ``trusted`` if their ``doc_id`` is in that table.
    """
    ids = trusted.select(F.col("doc_id").alias("t")).where(F.col("t").isNotNull()).distinct()
    # Trusted documents grow with the corpus, so they are matched by a shuffle at every size.
    marked = docs.select("doc_id", "text").join(ids.hint("merge"), F.col("doc_id") == F.col("t"), "left")
    spread = marked.select(F.col("t").isNotNull().cast("long").alias("t"), words_of(F.col("text")).alias("w"))
    grams = spread.select("t", F.explode(F.transform(F.array("w"), lambda w: features_of(w, buckets))[0]).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("every"), F.sum("t").alias("good"))
    full = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    listed = full.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "good", "every"))).alias("l"),
        F.sum("good").alias("goods"),
        F.sum("every").alias("all"),
    )
    ratio = lambda x: F.log((x["good"] + 1) / (F.col("goods") + buckets)) - F.log((x["every"] + 1) / (F.col("all") + buckets))
    return listed.select(F.transform("l", ratio).alias("ratios"))


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float = MIN_SCORE,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """One row per document with its counts, its score and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``, ``trusted`` needs ``doc_id``; other
    columns are ignored. A document fails the base rules with fewer than
    ``min_words`` words or when more than ``max_repeated_percent`` percent of
    them lie in repeated windows of three. Without trusted documents all
    ratios are those of unseen n-grams, and a warning is due to the caller: the
    score then only reflects how common a text's n-grams are. NULL and empty
    texts have no words and fail. Repeated rows are judged alike.
    """
    ratios = F.lit(np.array(log_ratios(docs, trusted, buckets).first()["ratios"]))
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))

    def measures(w: Column) -> Column:
        score = F.aggregate(features_of(w, buckets), F.lit(0.0), lambda a, b: a + F.get(ratios, b))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.when(F.size(w) > 0, score / (2 * F.size(w))).alias("score"),
        )

    n_dup = bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
    measured = docs.select(
        F.col("doc_id"),
        bound(words_of(F.col("text")), measures).alias("m"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        n_dup.alias("n_dup_lines"),
    )
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > max_repeated_percent * F.col("m.n_words"))
    return measured.select(
        "doc_id",
        "m.n_words",
        "m.word_chars",
        "n_symbols",
        "n_dup_lines",
        "m.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.coalesce(F.col("m.score"), F.lit(float("-inf"))) >= min_score)).alias("kept"),
        F.col("m.score").alias("score"),
    )
