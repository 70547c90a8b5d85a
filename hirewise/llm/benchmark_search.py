"""Benchmark contamination: which words of a document repeat a benchmark item.

Texts are compared as sequences of lower-cased alphanumeric words. Every run of
``window`` consecutive words of a benchmark item is a pattern; an item with
fewer words is one pattern. Patterns of equal length are searched together by
the Wu-Manber method over words: a table of word blocks tells how far the
search may jump, blocks that end a pattern select the patterns to test, and
those are compared word by word.

Documents never move: each task searches its own rows. The benchmark is read in
blocks of bounded size, and only one block at a time is broadcast.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from hirewise.llm.columns import add_columns
from hirewise.operators.lineage import cut_lineage

WINDOW = 13
#: A document is contaminated when at least one word in this many repeats an item.
ONE_IN = 20
#: Bytes of benchmark text that are broadcast at once.
BLOCK_BYTES = 4_000_000
#: Words in a block of the shift table.
BLOCK_WORDS = 3

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def folded_words(text: str) -> list[bytes]:
    """Lower-cased (A to Z only) runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(_FOLD).split()


class PatternSearch:
    """Wu-Manber search for patterns that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.farthest), length - end)
            self.ending.setdefault(pattern[length - self.block :], []).append((pattern, items))

    def occurrences(self, words: tuple[bytes, ...]):
        """(first word, items) of each pattern found."""
        end, block, shift = self.length, self.block, self.shift
        while end <= len(words):
            key = words[end - block : end]
            jump = shift.get(key, self.farthest)
            if jump:
                end += jump
                continue
            at = end - self.length
            for pattern, items in self.ending[key]:
                if words[at] == pattern[0] and words[at:end] == pattern:
                    yield at, items
            end += 1


def searches(items: list[tuple[str, str]], window: int) -> list[PatternSearch]:
    """One search for each pattern length that the (item id, text) pairs have."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = tuple(folded_words(text))
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(words[at : at + length], set()).add(item)
    return [PatternSearch(length, patterns) for length, patterns in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, block_bytes: int):
    """The benchmark's (item id, text) pairs, in lists of about ``block_bytes`` bytes of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for k in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        yield [tuple(row) for row in part.collect()]


def mark_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
    keep_text: bool = True,
) -> DataFrame:
    """Find every occurrence of ``benchmark`` (item_id, text) patterns in the ``text`` of ``docs``.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids of
    the items found, as sorted text) and ``hit_spans`` (first word and word
    after the last, in turn, of each stretch of hit words). They replace
    columns of those names. Each input row gives one row, repeated rows
    included. A null or empty text has no words; benchmark rows with a null id
    or text, or without words, match nothing.
    """
    spark = docs.sparkSession
    added = [StructField("n_words", LongType()), StructField("n_hit", LongType()),
             StructField("items", ArrayType(StringType())), StructField("hit_spans", ArrayType(IntegerType()))]
    found = docs
    for k, block in enumerate(_blocks(benchmark, block_bytes)):
        shared = spark.sparkContext.broadcast(block)

        def start(shared=shared, later=k > 0):
            tables = searches(shared.value, window)

            def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
                n_words, n_hit, items, spans = [], [], [], []
                texts = batch.column("text")
                for i in range(batch.num_rows):
                    words = tuple(folded_words(texts[i].as_py() or ""))
                    names = set(batch.column("items")[i].as_py()) if later else set()
                    ends = batch.column("hit_spans")[i].as_py() if later else []
                    hits = list(zip(ends[::2], ends[1::2]))
                    for table in tables:
                        for at, of in table.occurrences(words):
                            hits.append((at, at + table.length))
                            names |= of
                    merged: list[int] = []
                    for first, after in sorted(hits):
                        if merged and first <= merged[-1]:
                            merged[-1] = max(merged[-1], after)
                        else:
                            merged += (first, after)
                    n_words.append(len(words))
                    n_hit.append(sum(merged[1::2]) - sum(merged[::2]))
                    items.append(sorted(names))
                    spans.append(merged)
                return {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                        "items": pa.array(items, pa.list_(pa.string())),
                        "hit_spans": pa.array(spans, pa.list_(pa.int32()))}

            return compute

        # A later block adds to what the earlier ones found; a written table between them keeps
        # a single block in each worker's memory.
        found = add_columns(cut_lineage(found) if k else found, added, start)
    return found if keep_text else found.drop("text")


def contaminated(one_in: int = ONE_IN):
    """Whether a marked document repeats enough of the benchmark to be left out."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document: word counts, items found and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return mark_benchmark_words(docs, benchmark, keep_text=False).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
