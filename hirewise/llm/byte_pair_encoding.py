"""Byte-level BPE encoding and decoding with recursive SQL.

Texts are split into words by the tokenizer's pattern. Each worker keeps an
in-process DuckDB connection with the merge table: every pair of tokens whose
bytes together are a token, ranked by that token. A recursive query holds one
row per word and token position, joins neighbours to the merge table and
contracts each word's leftmost pair of least rank until no pair is left. Words
that were encoded before are looked up. Decoding joins ids to their bytes and
puts them together in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from hirewise.llm.columns import add_columns, texts_of

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words per recursive query, and words that a worker learns before it forgets those unused since.
WORDS_PER_QUERY, REMEMBERED = 20_000, 200_000
#: Ids that are decoded by one query; longer texts are put together from several.
DECODED_AT_ONCE = 100_000
#: The query rewrites a word once per merge, so longer words (in bytes) are merged through a heap.
QUERY_WORD_BYTES = 64

ENCODE = """
WITH RECURSIVE state(step, word, pos, after, token) AS (
    SELECT 0, word, pos, pos + 1, token FROM symbols
    UNION ALL
    SELECT s.step + 1, s.word, s.pos,
           CASE WHEN s.pos = best.pos THEN best.after ELSE s.after END,
           CASE WHEN s.pos = best.pos THEN best.merged ELSE s.token END
    FROM state s JOIN (
        SELECT l.word, min(m.merged) AS merged,
               arg_min(l.pos, m.merged * 4294967296 + l.pos) AS pos,
               arg_min(r.pos, m.merged * 4294967296 + l.pos) AS gone,
               arg_min(r.after, m.merged * 4294967296 + l.pos) AS after
        FROM state l
        JOIN state r ON r.pos = l.after
        JOIN merges m ON m.token = l.token AND m.following = r.token
        GROUP BY l.word
    ) best ON best.word = s.word
    WHERE s.pos <> best.gone
)
SELECT word, list(token ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word
"""

DECODE = """
SELECT t.row AS row, string_agg(v.hex, '' ORDER BY t.pos) AS hex
FROM tokens t JOIN vocabulary v ON v.token = t.token
GROUP BY t.row
"""


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a ranks file: base64 of the bytes, then the rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines())}


class BytePairCodec:
    """Encodes words and decodes ids with one DuckDB connection."""

    def __init__(self, ranks: bytes, pattern: str):
        self.ranks = read_ranks(ranks)
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers
        self.older: dict[str, bytes] = {}
        pairs = np.fromiter(
            (x for t, rank in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks
             for x in (self.ranks[t[:i]], self.ranks[t[i:]], rank)), np.int64).reshape(-1, 3)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "allocator_flush_threshold": "16MB", "temp_directory": ""})
        self._load("merges", dict(zip(("token", "following", "merged"), pairs.T)))
        self._load("vocabulary", {"token": list(self.ranks.values()), "hex": [t.hex() for t in self.ranks]})

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that are no tokens themselves, by the recursive query."""
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        self.db.register("symbols", pa.table({
            "word": word,
            "pos": np.arange(len(word)) + word,  # a gap after each word keeps its neighbours apart
            "token": self.byte_ids[np.frombuffer(b"".join(words), np.uint8)],
        }))
        found = self.db.sql(ENCODE).to_arrow_table()
        self.db.unregister("symbols")
        lists = found["ids"].combine_chunks()
        tokens, ends = lists.flatten().to_numpy().astype(np.int32).tobytes(), np.asarray(lists.offsets) * 4
        ids = [b""] * len(words)
        for word, first, after in zip(found["word"].to_pylist(), ends.tolist(), ends[1:].tolist()):
            ids[word] = tokens[first - ends[0] : after - ends[0]]
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """The same contraction for one long word, with its pairs in a heap."""
        parts, after = [word[i : i + 1] for i in range(len(word))], list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, bytes, bytes]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(word) and (rank := self.ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(len(word)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(word) or parts[j] != right:
                continue  # one of them was merged meanwhile
            parts[i], parts[j], after[i] = left + right, b"", after[j]
            if after[i] < len(word):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [self.ranks[p] for p in parts if p]

    def _learn(self, words: set[str]) -> None:
        queued: list[tuple[str, bytes]] = []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                self.known[word] = np.int32(self.ranks[data]).tobytes()
            elif len(data) > QUERY_WORD_BYTES:
                self.known[word] = np.array(self.merge_long(data), np.int32).tobytes()
            else:
                queued.append((word, data))
        for at in range(0, len(queued), WORDS_PER_QUERY):
            part = queued[at : at + WORDS_PER_QUERY]
            self.known.update(zip((w for w, _ in part), self._merge([d for _, d in part])))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = {w for words in split for w in words}.difference(self.known)
        again = missing.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(missing.difference(again))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Bytes of each list of ids."""
        tokens, rows = ids.flatten(), np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(np.asarray(ids.offsets)))
        texts: list[list[bytes]] = [[] for _ in range(len(ids))]
        for at in range(0, len(tokens), DECODED_AT_ONCE):
            part = tokens.slice(at, DECODED_AT_ONCE)
            self.db.register("tokens", pa.table({
                "row": rows[at : at + len(part)], "pos": np.arange(len(part), dtype=np.int32), "token": part}))
            found = self.db.sql(DECODE).to_arrow_table()
            self.db.unregister("tokens")
            for row, text in zip(found["row"].to_pylist(), found["hex"].to_pylist()):
                texts[row].append(bytes.fromhex(text))
        return [b"".join(parts) for parts in texts]


@lru_cache(maxsize=1)
def _codec(ranks: bytes, pattern: str) -> BytePairCodec:
    return BytePairCodec(ranks, pattern)


def _shared_ranks(df: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, keep_text: bool = True) -> DataFrame:
    """Add ``ids``, the token ids of each ``text`` (null counts as empty: no ids).

    No special tokens are recognised or added. Each row gives one row; a column
    called ``ids`` is replaced.
    """
    ranks = _shared_ranks(docs, ranks_file)

    def start():
        codec = _codec(ranks.value, pattern)
        return lambda batch: {"ids": codec.encode(texts_of(batch, "text"))}

    return add_columns(docs, [StructField("ids", ArrayType(IntegerType()))], start, () if keep_text else ("text",))


def decode(encoded: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for (null or empty ids: no bytes)."""
    ranks = _shared_ranks(encoded, ranks_file)

    def start():
        codec = _codec(ranks.value, pattern)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            ids = pa.array([x or [] for x in batch.column("ids").to_pylist()], pa.list_(pa.int32())) \
                if batch.column("ids").null_count else batch.column("ids")
            return {"decoded": pa.array(codec.decode(ids), pa.binary())}

        return compute

    return add_columns(encoded, [StructField("decoded", BinaryType())], start, rows=256)


def round_trip(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, keep_text: bool = True, keep_codec: bool = True
) -> DataFrame:
    """Add ``ids`` as :func:`encode` does and ``decoded`` as :func:`decode` does, with one codec for both.

    Workers keep the codec and the words it has learned for their next task.
    Without ``keep_codec`` it goes with its task, which takes more time but leaves
    the memory to other stages of the same application.
    """
    ranks = _shared_ranks(docs, ranks_file)

    def start():
        codec = (_codec if keep_codec else BytePairCodec)(ranks.value, pattern)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            ids = codec.encode(texts_of(batch, "text"))
            return {"ids": ids, "decoded": pa.array(codec.decode(ids), pa.binary())}

        return compute

    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]
    return add_columns(docs, added, start, () if keep_text else ("text",), rows=512)


def run_byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, path, keep_text=False).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
