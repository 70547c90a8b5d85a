"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, letters of other scripts that look Latin,
and digits or signs that stand for letters. The lexicon holds word beginnings
with the log odds that they have in labelled toxic documents. An Aho-Corasick
automaton finds them in one pass, leaving out those inside exception phrases.
The weights found, per word of text, give the score.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from hirewise.llm import logistic
from hirewise.llm.columns import add_columns, texts_of

#: Labelled rows that the lexicon and its scale are learned from, at most.
LABELLED_ROWS = 20_000
#: Letters of a word beginning; toxic documents that must hold it; least log odds.
STEM_LETTERS, LEAST_DOCUMENTS, LEAST_ODDS = (4, 5, 6), 3, 3.0
#: Everyday phrases that hold a term of the lexicon.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "pond scum", "scum line")
HELD_OUT_OF = 5

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
LOOKALIKES = dict(zip("авеіјкмнорѕстухԁɡαβεικνορτυχ", "abeijkmhopsctyxdgabeiknoptux"))
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))


class _Folds(dict):
    """Folds a character when a text first has it; what is no letter or digit parts words."""

    def __missing__(self, code: int) -> str:
        out = []
        for c in unicodedata.normalize("NFKD", chr(code).lower()):
            c = SUBSTITUTES.get(c) or LOOKALIKES.get(c, c)
            if not unicodedata.combining(c):
                out.append(c if c.isalnum() else " ")
        self[code] = "".join(out)
        return self[code]


_FOLDS = _Folds()


def fold(text: str) -> str:
    """Lower-case Latin letters where a reader would see them, and one space between words."""
    return " ".join(text.translate(_FOLDS).split())


def stems(folded: str) -> set[str]:
    """The word beginnings of a folded text; a shorter word counts whole."""
    words = set(folded.split())
    return {w[:n] for w in words for n in STEM_LETTERS}


def automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        whole = " " if len(stem) < min(STEM_LETTERS) else ""  # a short term is a word, not a beginning
        found.add_word(f" {stem}{whole}", (len(stem + whole), weight))
    for phrase in exceptions:
        found.add_word(f" {fold(phrase)} ", (len(fold(phrase)), None))
    found.make_automaton()
    return found


def density(folded: str, terms: ahocorasick.Automaton) -> float:
    """Summed weights of the terms found, the longest at each word, per root of the number of words."""
    best: dict[int, tuple[int, float]] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in terms.iter(f" {folded} "):
        if weight is None:
            excepted.append((end - length, end))
        elif best.get(end - length, (0,))[0] < length:
            best[end - length] = (length, weight)
    excepted.sort()
    reach = [-1, *accumulate((b for _, b in excepted), max)]  # of the phrases that begin so far
    total = sum(w for at, (_, w) in best.items() if reach[bisect_left(excepted, (at + 2,))] <= at)
    return total / (1 + folded.count(" ")) ** 0.5


def _labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The texts of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds, from (text, toxic) rows."""
    def count(batches):
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter({"": 0}), 1: Counter({"": 0})}
            for text, toxic in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist()):
                seen[int(toxic > 0)].update(stems(fold(text)) | {""})  # the empty stem counts documents
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), *(pa.array([seen[k][n] for n in names], pa.int64()) for k in (0, 1))],
                ["stem", "clean", "toxic"])

    counts = labelled.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.where("stem = ''").first()
    if not totals or not totals["toxic"]:
        return {}
    odds = F.log((F.col("toxic") + 0.1) / (totals["toxic"] + 0.2)) - F.log(
        (F.col("clean") + 0.1) / (totals["clean"] + 0.2))
    terms = counts.where((F.col("stem") != "") & (F.col("toxic") >= LEAST_DOCUMENTS)).select(
        "stem", odds.alias("odds"), "toxic").where(F.col("odds") >= LEAST_ODDS)
    return {r["stem"]: r["odds"] for r in terms.collect()}


def score_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``score``, the probability that a ``text`` is toxic, learned from ``labels`` (doc_id, toxic).

    At most ``rows`` labelled documents are used; rows with a null are not. A
    null or empty text scores as one without terms. Without toxic labels the
    lexicon is empty and every score is the same. Each row gives one row; a
    column called ``score`` is replaced.
    """
    spark = docs.sparkSession
    labelled = _labelled(docs, labels, rows)
    lexicon = spark.sparkContext.broadcast(learn_lexicon(labelled))

    def start_density():
        found = automaton(lexicon.value, exceptions)
        return lambda batch: {"density": pa.array([density(fold(t), found) for t in texts_of(batch, "text")], pa.float64())}

    sample = add_columns(labelled, [StructField("density", DoubleType())], start_density, ("text",)).toPandas()
    slope, base = logistic.fit(sample[["density"]].to_numpy(float), (sample["toxic"] > 0).to_numpy(float), 0.01) \
        if len(sample) else (0.0, 0.0)

    def start():
        found = automaton(lexicon.value, exceptions)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            x = np.array([density(fold(t), found) for t in texts_of(batch, "text")], dtype=float)
            return {"score": pa.array(logistic.sigmoid(slope * x + base))}

        return compute

    return add_columns(docs, [StructField("score", DoubleType())], start, () if keep_text else ("text",))


def held_out():
    """Every fifth document by a checksum of its id is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    return score_toxicity(docs, labels, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast(IntegerType()).alias("predicted"))
