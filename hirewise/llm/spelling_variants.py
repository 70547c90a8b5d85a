"""Grouping of words that are one typing error apart, with the usual form of each.

Asymmetric q-chunks find the pairs without comparing all words: the shorter word of
a pair gives two disjoint chunks, its halves, and the other one its grams of that
length at every place where a chunk can lie. One edit leaves one of the two chunks
whole and moves it by one place at most, so the join misses no pair. Many words share
a half, so each chunk is joined together with the quarter of the other half that the
edit leaves whole too. An exact edit distance confirms what is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.operators.lineage import cut_lineage

#: Runs of ASCII letters and the letters of the Latin-1 block.
WORD = "[A-Za-zÀ-ÿ]+"
#: Least length and number of occurrences of a word that takes part.
LEAST_SIZE, LEAST_COUNT = 6, 5
#: How many times as often as a word its usual form occurs, at least.
FORM_RATIO = 5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What a word shows to words of ``short`` code points or one more: one of the halves of the shorter
#: word, at its place from the start or from the end, and one quarter of the other half. Of these four
#: pairs one edit leaves one whole.
_GRAMS = """explode(transform(shorts, short -> struct(short, short div 2 AS half, short div 4 AS fore,
    short div 2 + (short - short div 2) div 2 AS aft))) AS cut"""
_KEYS = """explode(array(
    struct(0 AS part, left(word, int(cut.half)) AS gram, right(word, int(cut.short - cut.aft)) AS rest),
    struct(1 AS part, left(word, int(cut.half)) AS gram, substr(word, int(cut.half + 1), int(cut.aft - cut.half)) AS rest),
    struct(2 AS part, right(word, int(cut.short - cut.half)) AS gram,
           substr(word, int(length(word) - cut.short + cut.fore + 1), int(cut.half - cut.fore)) AS rest),
    struct(3 AS part, right(word, int(cut.short - cut.half)) AS gram, left(word, int(cut.fore)) AS rest))) AS key"""


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts, capitals A to Z counted as small letters."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run")).groupBy("run").count()
    return runs.groupBy(F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n"))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways round, for words that one inserted, deleted or replaced code point tells apart.

    ``words`` (word, n) holds distinct words of two code points or more.
    """
    size = F.length("word")

    def grams(shorts: Column) -> DataFrame:
        return words.withColumn("shorts", shorts).selectExpr("word", "n", _GRAMS).selectExpr("word", "n", "cut.short", _KEYS).select(
            "word", "n", F.xxhash64("short", "key").alias("gram"))

    chunks, others = grams(F.array(size)), grams(F.array(size, size - 1)).toDF("near", "near_n", "gram")
    longer = F.length("near") - size
    found = chunks.join(others, "gram").where((longer == 1) | ((longer == 0) & (F.col("word") < F.col("near")))).where(
        F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return found.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")).select(
        *(F.when(F.col("turned"), F.col(b)).otherwise(F.col(a)).alias(a)
          for a, b in (("word", "near"), ("n", "near_n"), ("near", "word"), ("near_n", "n"))))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where a walk along ``forms`` (word, form) ends.

    A form occurs several times as often as its word, so walks are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while True:
        moved = cut_lineage(roots.join(onward, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_size: int = LEAST_SIZE, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row for every word of ``docs`` (text) that is long and frequent enough, with the form it is a variant of.

    Columns: ``word``; ``form``, the most frequent near word (ties: the first in
    code-point order) if it occurs at least ``FORM_RATIO`` times as often, else
    null; ``root``, where the forms lead to in the end, or the word itself; ``n``;
    ``n_near``; ``form_n``. A null or empty text has no words; repeated rows count
    again; other columns are ignored.
    """
    words = cut_lineage(count_words(docs).where((F.length("word") >= least_size) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near")))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= FORM_RATIO * F.col("n")
    out = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    return out.join(last_forms(out.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
