"""Removal of passages that occur more than once in a corpus.

A window of ``window`` consecutive words recurs if the same words start anywhere
else, in the same document or another. Documents are dealt into shards of
bounded size:

1. Of each window one short phrase is picked by its hash (equal windows pick
   equal phrases). Only windows whose phrase recurs can recur themselves.
2. Those windows are counted over all shards, once for each shard that has them, by
   96 bits of two hashes. Recurring ones are confirmed, and neighbours join into passages.
3. Each shard compiles an Aho-Corasick automaton from its own passages, cut into
   blocks so short that every window holds a whole one, and streams its documents
   through it. A block found is extended word by word along the passage;
   stretches of a window or more are repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from hirewise.llm.columns import extended_schema
from hirewise.llm.word_hashes import Words, mix, pieces
from hirewise.operators.partitioning import parallelism

WINDOW = 35
#: Words in the phrase that is picked from each window.
PHRASE = 8
SHARD_BYTES = 4_000_000
#: Shards that one task works on, one after another, at most.
SHARDS_A_TASK = 6


def deal_into_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``_shard`` and ``_row`` (a hash of id and text), partitioned by shard.

    A shard holds about ``shard_bytes`` bytes of text; plans that read the result
    as a whole share its one shuffle.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    return docs.withColumn("_row", F.xxhash64("doc_id", "text")).withColumn(
        "_shard", F.pmod("_row", F.lit(shards))).repartition(max(parallelism(docs), shards // SHARDS_A_TASK), "_shard")


def _windows(texts: pa.ChunkedArray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For pieces of the texts: each window's text, first word in it, two hashes, and hash of its picked phrase.

    Last come the indexes of the windows that are the first to pick a phrase at its place.
    """
    phrase = min(PHRASE, window)
    for at, part in pieces(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts):
        words = Words(part)
        hashes = words.hashes()
        first, whole = words.phrases(hashes, window)
        check = words.phrases(mix(hashes), window)[1]
        if not len(first):
            continue
        start, short = words.phrases(hashes, phrase)
        every = np.zeros(len(hashes), dtype=np.uint64)
        every[start] = short
        choice = np.lib.stride_tricks.sliding_window_view(every[: len(hashes) - phrase + 1], window - phrase + 1)
        place = first + choice[first].argmin(axis=1)
        text = words.texts()[first]
        yield text + at, first - words.bounds[text], whole, check, every[place], np.unique(place, return_index=True)[1]


def _counted(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values with the index of their first place and their number."""
    return np.unique(np.concatenate(values or [np.zeros(0, np.uint64)]), return_index=True, return_counts=True)


def _recurring(counts: DataFrame, *key: str) -> DataFrame:
    """The rows of ``counts`` whose ``key`` occurs twice or more over all shards."""
    total = F.sum("n").over(Window.partitionBy(*key))
    return counts.withColumn("n", total).where("n > 1").drop("n")


def _equal(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements agree before the first that differs."""
    n = min(len(left), len(right))
    differ = left[:n] != right[:n]
    return int(differ.argmax()) if differ.any() else n


class Passages:
    """The recurring passages of one shard, and where they occur in a text."""

    def __init__(self, texts: list[list[bytes]], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.numbers: dict[bytes, int] = {}  # of the words that passages have
        self.lists = [[self.numbers.setdefault(w, len(self.numbers)) for w in words] for words in texts]
        self.texts = [np.array(numbers) for numbers in self.lists]
        blocks: dict[str, list[tuple[int, int]]] = {}
        for k, words in enumerate(texts):
            for at in range(0, len(words) - self.block + 1, self.block):
                blocks.setdefault(self._joined(words[at : at + self.block]), []).append((k, at))
        self.found = ahocorasick.Automaton()
        for text, places in blocks.items():
            self.found.add_word(text, (len(text), places))
        if blocks:
            self.found.make_automaton()

    @staticmethod
    def _joined(words: list[bytes]) -> str:
        # One character for each byte, so that positions are byte positions.
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def covered(self, words: list[bytes]) -> np.ndarray:
        """Whether each word lies in a stretch of ``window`` or more words of a passage."""
        out = np.zeros(len(words), dtype=bool)
        if len(words) < self.window or not len(self.found):
            return out
        text = self._joined(words)
        numbers, reached, low, high = None, {}, 0, 0
        for end, (length, places) in self.found.iter(text):
            if numbers is None:
                spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                known = list(map(self.numbers.get, words, repeat(-1)))
                numbers = np.array(known)
            at = int(np.searchsorted(spaces, end - length + 1))
            inside = low <= at and at + self.block <= high
            for passage, offset in places:
                if inside:
                    # low:high is covered; only a passage that goes on past one of its ends widens it.
                    other, left, right = self.lists[passage], low - 1 - at + offset, high - at + offset
                    if not (low and left >= 0 and other[left] == known[low - 1]) and not (
                            high < len(known) and right < len(other) and other[right] == known[high]):
                        continue
                line = (passage, at - offset)
                if reached.get(line, -1) > at:
                    continue  # inside a stretch that was followed before
                other = self.texts[passage]
                before = _equal(numbers[at - min(at, offset) : at][::-1], other[offset - min(at, offset) : offset][::-1])
                after = _equal(numbers[at:], other[offset:])
                reached[line] = at + after
                if before + after >= self.window:
                    out[at - before : at + after] = True
                    joined = at - before <= high
                    low, high = min(low, at - before) if joined else at - before, max(high, at + after)
        return out


def _passages(table: pa.Table, starts: pa.Table, window: int) -> Passages:
    """Join neighbouring recurring windows (row, start) into the passages of a shard."""
    row, start = starts["row"].to_numpy(), starts["start"].to_numpy()
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) != 1)) + 1
    place = {key: i for i, key in enumerate(table["_row"].to_pylist())}
    texts, last, words = [], None, []
    for group in np.split(np.arange(len(row)), breaks) if len(row) else []:
        if row[group[0]] != last:
            last = row[group[0]]
            words = (table["text"][place[int(last)]].as_py() or "").encode().split()
        texts.append(words[start[group[0]] : start[group[-1]] + window])
    return Passages(texts, window)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Drop from each ``text`` the words in windows that also start elsewhere in ``docs``.

    Words are runs of anything but ASCII white space. Adds ``n_words``,
    ``n_removed`` and ``kept_text``, the other words joined by one space; they
    replace columns of those names. All windows are judged on the input, so every
    copy of a passage goes. A null or empty text has no words. Each row of
    ``docs`` (doc_id, text and any others) gives one row, and repeated rows count
    as repeats of each other.
    """
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType()),
             StructField("kept_text", StringType())]
    schema = extended_schema(docs, added)
    dealt = deal_into_shards(docs.drop(*(f.name for f in added)), shard_bytes)

    def count_phrases(table: pa.Table) -> pa.Table:
        phrase, _, n = _counted([p[at] for *_, p, at in _windows(table["text"], window)])
        return pa.table({"_shard": np.full(len(phrase), table["_shard"][0].as_py()), "phrase": phrase.view(np.int64), "n": n})

    phrases = _recurring(dealt.groupBy("_shard").applyInArrow(count_phrases, "_shard long, phrase long, n long"), "phrase")

    def count_windows(table: pa.Table, recurring: pa.Table) -> pa.Table:
        rows, starts, hashes, checks = [], [], [], []
        known = np.sort(recurring["phrase"].to_numpy().view(np.uint64))
        for text, start, whole, check, phrase, _ in _windows(table["text"], window) if len(known) else ():
            hit = known[np.minimum(np.searchsorted(known, phrase), len(known) - 1)] == phrase
            rows.append(text[hit])
            starts.append(start[hit])
            hashes.append(whole[hit])
            checks.append(check[hit])
        found, first, n = _counted(hashes)
        rows, starts, checks = (np.concatenate(x or [np.zeros(0, np.int64)])[first] for x in (rows, starts, checks))
        shard = table["_shard"][0].as_py() if table.num_rows else 0
        return pa.table({"_shard": np.full(len(found), shard), "window": found.view(np.int64),
                         "check": checks.astype(np.uint32).view(np.int32), "n": n,
                         "row": table["_row"].to_numpy()[rows], "start": starts.astype(np.int32)})

    windows = _recurring(
        dealt.groupBy("_shard").cogroup(phrases.groupBy("_shard")).applyInArrow(
            count_windows, "_shard long, window long, check int, n long, row long, start int"),
        "window", "check").drop("window", "check")

    def remove(table: pa.Table, starts: pa.Table) -> pa.Table:
        passages = _passages(table, starts, window)
        n_words, n_removed, kept = [], [], []
        for text in table["text"]:
            words = (text.as_py() or "").encode().split()
            gone = passages.covered(words)
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if n_removed[-1] else words).decode())
        new = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
               "kept_text": pa.array(kept, pa.string())}
        return pa.table({f.name: new[f.name] if f.name in new else table[f.name] for f in schema})

    return dealt.groupBy("_shard").cogroup(windows.groupBy("_shard")).applyInArrow(remove, schema)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
