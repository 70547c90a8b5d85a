"""A text quality classifier that needs no labels.

Simple heuristics vote on each document: good, bad or no vote. Expectation
maximisation over the counts of vote patterns estimates how reliable each
heuristic is, and gives every pattern a probability of being good. Those
probabilities are the labels for a linear scorer over hashed word features,
which also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from hirewise.llm import logistic
from hirewise.llm.columns import add_columns, texts_of
from hirewise.llm.word_hashes import Words, mix, pieces

GOOD, BAD, SILENT = "g", "b", "-"
#: Documents whose features and vote-based labels the scorer is fitted on, at most.
FITTED_ROWS = 10_000
FEATURES = 512
#: Share of good texts expected before any vote.
GOOD_SHARE = 0.9
#: The least probability of being good that a kept document has.
LEAST_SCORE = 0.5

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_SIGNS = b"#$%&*|<>{}[]=+~^\\@_"


def _vote(value: float, good: float, bad: float) -> str:
    """Good up to one bound, bad from the other on."""
    return GOOD if value <= good else BAD if value >= bad else SILENT


def votes(text: str) -> str:
    """One letter for each heuristic; a text without words gets no votes."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return SILENT * 6
    upper, lower = (len(data) - len(data.translate(None, letters)) for letters in (_UPPER, _LOWER))
    signs = len(data) - len(data.translate(None, _SIGNS))
    return "".join((
        _vote(sum(map(eq, words, words[1:])) / n, 0.05, 0.25),          # the same word again and again
        _vote(upper / max(1, upper + lower), 0.25, 0.6),                # capitals
        _vote(signs / n, 0.05, 0.4),                                    # signs that prose rarely has
        _vote(data.count(b"!") / n, 0.1, 0.4),                          # exclamations
        _vote(words.count(b"|") / n, 0.02, 0.2),                        # remains of tables and menus
        _vote(1 - np.log(len(set(words)) + 1) / np.log(n + 1), 0.2, 0.35) if n >= 20 else SILENT,  # few distinct words
    ))


def pattern_probabilities(counts: dict[str, int], good_share: float = GOOD_SHARE, turns: int = 50) -> dict[str, float]:
    """Probability of being good for each vote pattern, given how often each pattern occurs.

    Each turn estimates how often a heuristic votes good and bad on good and on
    bad texts, then judges the patterns by those rates. A bad text has one
    defect or two, so the other heuristics praise it: praise counts as one vote
    together, an accusation counts fully.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], dtype=float)
    cast = np.array([[[v == kind for kind in (GOOD, BAD)] for v in p] for p in patterns], dtype=float)
    weight = cast * [1 / len(patterns[0]), 1]
    # A heuristic rarely accuses good text, so the first guess trusts every accusation.
    good = np.array([0.001 if BAD in p else 0.999 for p in patterns])
    for _ in range(turns):
        score = np.full(len(patterns), np.log(good_share / (1 - good_share)))
        for part, sign in ((good, 1), (1 - good, -1)):
            rates = np.einsum("p,plk->lk", part * n, cast) + 0.1
            score += sign * np.einsum("plk,lk->p", weight, np.log(rates / rates.sum(axis=1, keepdims=True)))
        good = logistic.sigmoid(score)
    return dict(zip(patterns, good.tolist()))


def features(texts: pa.Array) -> np.ndarray:
    """Hashed word features of each text, as shares of its words: shape, ending, length, and repetition."""
    return np.concatenate([np.zeros((0, FEATURES)), *(_features(part) for _, part in pieces(texts))])


def _features(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    n, text = len(words.starts), words.texts()
    out = np.zeros((len(texts), FEATURES))
    if not n:
        return out
    kinds = np.full(256, 0)  # letters in lower case, capitals, digits, other ASCII, beyond ASCII
    kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 4
    kinds[33:48], kinds[58:65], kinds[91:97], kinds[123:127] = 3, 3, 3, 3
    first, last = words.data[words.starts], words.data[words.ends - 1]
    before_last = words.data[np.maximum(words.ends - 2, words.starts)]
    hashes = words.hashes()
    again = np.zeros(n, dtype=np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    length = np.minimum(words.ends - words.starts, 31)
    values = (kinds[first] * 64 + kinds[before_last] * 8 + kinds[last], last.astype(np.int64), length, again)
    for kind, value in enumerate(values):
        at = mix((value + 1000 * kind).astype(np.uint64)) % np.uint64(FEATURES)
        out += np.bincount(text * FEATURES + at.astype(np.int64), minlength=out.size).reshape(out.shape)
    return out / np.maximum(1, np.diff(words.bounds))[:, None]


def add_votes(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    def start():
        return lambda batch: {"votes": pa.array([votes(t) for t in texts_of(batch, "text")], pa.string())}

    return add_columns(docs, [StructField("votes", StringType())], start, () if keep_text else ("text",))


def _fit(docs: DataFrame, good: dict[str, float], rows: int) -> np.ndarray:
    """Weights of the linear scorer, from a sample chosen by a hash of the document id."""
    chosen = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def start():
        return lambda batch: {
            "votes": pa.array([votes(t) for t in texts_of(batch, "text")], pa.string()),
            "features": pa.array([x.tobytes() for x in features(batch.column("text")).astype(np.float32)], pa.binary())}

    sample = add_columns(
        docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id"),
        [StructField("votes", StringType()), StructField("features", BinaryType())], start, ("text",)
    ).limit(rows).collect()
    if not sample:
        return np.zeros(FEATURES + 1)
    x = np.array([np.frombuffer(row["features"], np.float32) for row in sample], dtype=float)
    return logistic.fit(x, np.array([good.get(row["votes"], 0.5) for row in sample]), 0.01)


def score_quality(docs: DataFrame, rows: int = FITTED_ROWS, keep_text: bool = True) -> DataFrame:
    """Add ``votes``, ``weak_label``, ``quality_score`` (0 to 1) and ``keep`` to ``docs`` (doc_id, text).

    The reliability of the heuristics comes from all documents, the weights of
    the scorer from at most ``rows`` of them. A null or empty text has no votes
    and no features: it gets the score 0 and is not kept. Each row gives one
    row; columns of those names are replaced.
    """
    spark = docs.sparkSession
    counts = add_votes(docs.select("text"), keep_text=False).groupBy("votes").count().collect()
    good = pattern_probabilities({row["votes"]: row["count"] for row in counts if row["votes"].strip(SILENT)})
    model = spark.sparkContext.broadcast((good, _fit(docs, good, rows)))

    def start():
        known, weights = model.value

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            x = features(batch.column("text"))
            score = np.where(x.any(axis=1), logistic.sigmoid(x @ weights[:-1] + weights[-1]), 0.0)
            cast = [votes(t) for t in texts_of(batch, "text")]
            return {"votes": pa.array(cast, pa.string()),
                    "weak_label": pa.array([known.get(v, 0.5) for v in cast], pa.float64()),
                    "quality_score": pa.array(score), "keep": pa.array(score >= LEAST_SCORE)}

        return compute

    return add_columns(docs, [StructField("votes", StringType()), StructField("weak_label", DoubleType()),
                              StructField("quality_score", DoubleType()), StructField("keep", BooleanType())],
                       start, () if keep_text else ("text",))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the heuristics' votes and whether to keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, keep_text=False)
