"""Exact token counts of texts of any length under a byte-level BPE tokenizer.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are
spliced where both start a new pre-token at the same character, away from the
first chunk's end. The tokenizer splits text from left to right and never looks
back, so from such a place on both chunks go on exactly as the whole text does.
Where no such place exists in the overlap, the chunk is widened and encoded
again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from hirewise.llm.columns import add_columns, texts_of

#: Characters in a chunk of a huge text, and those that it shares with the next.
CHUNK, OVERLAP = 32_768, 512
TOKEN_LIMIT = 1024
#: Distinct pre-tokens whose counts a worker remembers.
REMEMBERED = 400_000

#: How a byte-level pre-tokenizer splits text.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _encode(tokenizer: Tokenizer, text: str):
    return tokenizer.encode(text, add_special_tokens=False)


def _pretoken_starts(encoding, at: int) -> dict[int, int]:
    """Character where each pre-token starts in the text, with the index of its first token."""
    words, offsets = encoding.word_ids, encoding.offsets
    return {offsets[i][0] + at: i for i in range(len(words)) if i == 0 or words[i] != words[i - 1]}


def count_long_text(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in chunks that overlap and are spliced at common boundaries."""
    margin = max([2, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, since, at, end = 0, 0, 0, chunk
    left = _encode(tokenizer, text[:end])
    starts = _pretoken_starts(left, at)
    while end < len(text):
        begin = max(at + 1, end - overlap)
        right = _encode(tokenizer, text[begin : end + chunk])
        others = _pretoken_starts(right, begin)
        # The last pre-tokens of the left chunk may go on in the whole text: they prove nothing.
        common = [p for p in sorted(starts)[:-2] if max(begin, since) < p <= end - margin and p in others]
        if common:
            total += starts[common[-1]] - starts[since]
            left, starts, since, at, end = right, others, common[-1], begin, end + chunk
        else:
            overlap *= 2
            end += overlap
            left = _encode(tokenizer, text[at:end])
            starts = _pretoken_starts(left, at)
    return total + len(left.ids) - starts[since]


class TokenCounter:
    """Counts tokens of ordinary texts by their pre-tokens, most of which repeat."""

    def __init__(self, definition: str, chunk: int, overlap: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.chunk, self.overlap = chunk, overlap
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = regex.compile(BYTE_LEVEL_SPLIT).findall
        # Counting by pre-token holds for plain byte-level tokenizers; others encode each text whole.
        self.by_piece = self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in repr(
            self.tokenizer.pre_tokenizer) and "Sequence" not in repr(self.tokenizer.pre_tokenizer)
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        out, pieces = [0] * len(texts), {}
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                out[i] = count_long_text(self.tokenizer, text, self.chunk, self.overlap)
            elif not self.by_piece or any(s in text for s in self.special):
                out[i] = len(_encode(self.tokenizer, text).ids)
            else:
                pieces[i] = self.split(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({p for found in pieces.values() for p in found}.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))
        for i, found in pieces.items():
            out[i] = sum(map(self.known.__getitem__, found))
        return out


@lru_cache(maxsize=1)
def _counter(definition: str, chunk: int, overlap: int) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    return TokenCounter(definition, chunk, overlap)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP, keep_text: bool = True
) -> DataFrame:
    """Add ``n_tokens``, the tokens of each ``text`` under the tokenizer of ``tokenizer_file``.

    Strings of special tokens inside a text count as the tokenizer handles them
    by default; none are added. A null or empty text has no tokens. Each row
    gives one row; a column called ``n_tokens`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = _counter(definition.value, chunk, overlap)
        return lambda batch: {"n_tokens": pa.array(counter.counts(texts_of(batch, "text")), pa.int64())}

    return add_columns(docs, [StructField("n_tokens", LongType())], start, () if keep_text else ("text",))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path, keep_text=False).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
