"""Likelihood of texts under a unigram model of subwords.

The pieces are those of an existing vocabulary; none are learned. Their weights
start from the vocabulary's own scores and are fitted to the corpus by
expectation maximisation over its distinct words. The probability of a word is
the sum over all ways to cut it into pieces, by a forward recursion in log
space. A word that the training texts have is also a piece of its own, weighted
by its count; cut words share what is left for unseen ones. A text's probability
is the product over its words and its end.

Word counts are summed over all training texts. To score, texts are dealt into
shards of bounded size, and each shard gets the scores of its own words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from hirewise.llm.columns import extended_schema
from hirewise.llm.components import checkpointed
from hirewise.llm.repeated_passages import deal_into_shards
from hirewise.llm.word_hashes import Words, pieces

SHARD_BYTES = 12_000_000
TURNS = 1
#: Distinct words that a task may hold before it passes their counts on.
COUNTED_AT_ONCE = 200_000
#: Share of the probability that is kept for characters outside the vocabulary, over all of Unicode.
UNKNOWN_SHARE, CHARACTERS = 1e-6, 0x110000
#: Letters in one table of words, and the mark of a place without one.
LETTERS_AT_ONCE, NO_LETTER = 100_000, (1 << 21) - 1

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary in lower case, with log weights that fall with their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found: dict[str, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).encode().translate(_LOWER).decode()
            found[piece] = found.get(piece, 0) + 1 / (10 - model.get_score(i))
    total = sum(found.values())
    return {p: math.log(w / total) for p, w in found.items()}


class Lattice:
    """All ways to cut words into pieces, followed for many words at a time.

    Words stand side by side in a table of letters, one word a column, so that one step of the recursion
    goes over all of them. The pieces form a tree; ``nodes`` numbers it by the letters that lead there.
    """

    def __init__(self, scores: dict[str, float]):
        self.nodes = {"": 0}
        steps = {}
        for piece in scores:
            for n in range(1, len(piece) + 1):
                if (beginning := piece[:n]) not in self.nodes:
                    steps[self.nodes[piece[: n - 1]] << 21 | ord(piece[n - 1])] = self.nodes[beginning] = len(self.nodes)
        self.steps = np.array([*sorted(steps), np.iinfo(np.int64).max])
        self.next = np.array([steps[k] for k in self.steps[:-1].tolist()] + [0])
        #: Log weight of the piece that ends at each node, if any, and last that of an unknown character.
        self.scores = np.full(len(self.nodes) + 1, -np.inf)
        self.scores[[self.nodes[p] for p in scores]] = list(scores.values())
        self.scores[-1] = math.log(UNKNOWN_SHARE / CHARACTERS)
        self.longest = max(map(len, scores), default=1)

    def _edges(self, letters: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, node) of every piece in a table of letters with ``width`` columns, ordered by end."""
        start = at = np.flatnonzero(letters != NO_LETTER)
        node, found = np.zeros(len(start), np.int64), []
        while len(start):
            key = node << 21 | letters[at]
            step = np.searchsorted(self.steps, key)
            goes_on = self.steps[step] == key
            if not found:  # a letter that is no piece is an unknown character
                unknown = start[~goes_on | (self.scores[self.next[step]] == -np.inf)]
                found.append((unknown, unknown + width, np.full(len(unknown), len(self.scores) - 1)))
            start, at, node = start[goes_on], at[goes_on] + width, self.next[step[goes_on]]
            whole = self.scores[node] > -np.inf
            found.append((start[whole], at[whole], node[whole]))
        start, end, node = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], node[order]

    def _forward(self, letters: np.ndarray, width: int, known: np.ndarray) -> tuple[np.ndarray, tuple, np.ndarray]:
        """Log probability of each beginning over all its cuts, with the edges and where each row's edges begin.

        ``known`` holds the values of the first rows.
        """
        start, end, node = edges = self._edges(letters, width)
        total = np.full(len(letters), -np.inf)
        total[: len(known)] = known
        first = np.flatnonzero(np.diff(end, prepend=-1))  # the edges that lead to one place follow each other
        rows = np.arange(0, len(letters) + 1, width)
        places, bounds = np.searchsorted(end[first], rows), np.searchsorted(end, rows)
        score = self.scores[node]
        for row in range(len(known) // width, len(rows) - 1):
            a, b, here = bounds[row], bounds[row + 1], first[places[row] : places[row + 1]]
            if a < b:
                total[end[here]] = np.logaddexp.reduceat(total[start[a:b]] + score[a:b], here - a)
        return total, edges, bounds

    @staticmethod
    def _tables(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(index of each text, its length, letters by row and column) for texts of like length."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(lengths, kind="stable")
        while len(order):
            # The longest first, as they set the height of the table.
            height = lengths[order[-1]] + 1
            chosen, order = np.split(order[::-1], [max(1, LETTERS_AT_ONCE // height)])
            order = order[::-1]
            n = lengths[chosen]
            flat = np.frombuffer("".join([texts[i] for i in chosen.tolist()]).encode("utf-32-le"), np.uint32)
            column = np.repeat(np.arange(len(n)), n)
            table = np.full(height * len(n), NO_LETTER, np.int64)
            table[(np.arange(len(flat)) - (np.cumsum(n) - n)[column]) * len(n) + column] = flat
            yield chosen, n, table

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log probability of each word over all its cuts."""
        found = np.zeros(len(words))
        long = [i for i, word in enumerate(words) if len(word) >= LETTERS_AT_ONCE]
        for i in long:
            found[i] = self._long_word("▁" + words[i])
        short = np.setdiff1d(np.arange(len(words)), long)
        for chosen, n, table in self._tables(["▁" + words[i] for i in short.tolist()]):
            total, _, _ = self._forward(table, len(n), np.zeros(len(n)))
            found[short[chosen]] = total[n * len(n) + np.arange(len(n))]
        return found

    def _long_word(self, text: str) -> float:
        """The same for one text of any length, in parts that overlap by the longest piece."""
        known, at = np.zeros(1), 0
        while True:
            part = np.frombuffer(text[at : at + LETTERS_AT_ONCE + self.longest].encode("utf-32-le"), np.uint32)
            total, _, _ = self._forward(np.append(part.astype(np.int64), NO_LETTER), 1, known)
            if at + len(part) == len(text):
                return float(total[-1])
            known, at = total[-self.longest :], at + len(part) + 1 - self.longest

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each node's piece is expected in the words, over all their cuts.

        Words too long for one table are taken in parts.
        """
        uses = np.zeros(len(self.scores))
        marked = ("▁" + word for word in words)
        texts = [t[i : i + LETTERS_AT_ONCE] for t in marked for i in range(0, len(t), LETTERS_AT_ONCE)]
        for _, n, table in self._tables(texts):
            total, (start, end, node), bounds = self._forward(table, len(n), np.zeros(len(n)))
            use = np.exp(total[start] + self.scores[node] - total[end])
            share = np.zeros(len(table))
            share[n * len(n) + np.arange(len(n))] = 1
            for a, b in zip(bounds[-2::-1].tolist(), bounds[:0:-1].tolist()):
                use[a:b] *= share[end[a:b]]
                share[start[a:b]] += use[a:b]  # pieces that end in one place start in different ones
            uses += np.bincount(node, weights=use, minlength=len(uses))
        return uses


def _hashed(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The lower-cased words of some texts, and their hashes."""
    words = Words(texts)
    words.data = np.frombuffer(words.data.tobytes().translate(_LOWER), np.uint8)
    return words, words.hashes()


def _distinct(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct lower-cased words, and how often each is used."""
    words, hashes = _hashed(texts)
    _, first, uses = np.unique(hashes, return_index=True, return_counts=True)
    if not len(first):
        return pa.array([], pa.string()), uses
    # Words and the gaps between them take turns.
    bounds = np.stack([words.starts, words.ends], axis=1).ravel()
    runs = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(words.data))
    return runs.take(pa.array(2 * first)).cast(pa.string()), uses


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over the ``text`` column; the word null counts the texts."""
    def added_up(counts):
        return pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("count", "sum")]).rename_columns(["word", "count"])

    def run(batches):
        seen, held = [pa.table({"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())})], 0
        for batch in batches:
            seen.append(pa.table({"word": pa.array([None], pa.string()), "count": [batch.num_rows]}))
            for _, part in pieces(batch.column(0)):
                names, uses = _distinct(part)
                seen.append(pa.table({"word": names, "count": uses}))
                held += len(names)
                if held > 2 * COUNTED_AT_ONCE:
                    seen = [added_up(seen)]
                    held = seen[0].num_rows
                    if held > COUNTED_AT_ONCE:
                        yield from seen[0].to_batches()
                        seen, held = [seen[0].slice(0, 0)], 0
        yield from added_up(seen).to_batches()
        pa.default_memory_pool().release_unused()  # workers live on after their task

    return texts.select("text").mapInArrow(run, "word string, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def fit_pieces(counts: DataFrame, scores: dict[str, float], turns: int = TURNS) -> dict[str, float]:
    """Log probabilities of the pieces, fitted to the words in ``counts`` (word, count)."""
    spark = counts.sparkSession
    for _ in range(turns):
        lattice = Lattice(scores)
        shared = spark.sparkContext.broadcast(lattice)

        def run(batches, shared=shared):
            uses = np.zeros(len(shared.value.scores))
            for batch in batches:  # each word once, as frequent ones are pieces of their own
                uses += shared.value.expected(batch.column("word").to_pylist())
            node = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(uses[node])], ["node", "uses"])

        uses = {row["node"]: row["uses"] for row in counts.where("word is not null").mapInArrow(
            run, "node long, uses double").groupBy("node").agg(F.sum("uses").alias("uses")).collect()}
        # Every piece keeps a little weight, so that unseen words can be cut as well.
        weights = {p: uses.get(lattice.nodes[p], 0.0) + 0.01 for p in scores}
        total = sum(weights.values())
        scores = {p: math.log((1 - UNKNOWN_SHARE) * w / total) for p, w in weights.items()}
    return scores


def score_texts(
    docs: DataFrame, learns: Column, scores: dict[str, float], turns: int = TURNS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Score each ``text`` of ``docs`` (doc_id, text) by models of the rows for which ``learns`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10 under word counts with
    one added to each) and ``score`` (log10 under the subword model). They
    replace columns of those names. A null or empty text is an end alone. Without
    training texts the pieces keep the weights given and nothing is known.
    """
    spark = docs.sparkSession
    counts = checkpointed(count_words(docs.where(learns)))
    ends, words, kinds, once = counts.agg(
        F.sum(F.when(F.col("word").isNull(), F.col("count"))), F.sum(F.when(F.col("word").isNotNull(), F.col("count"))),
        F.count("word"), F.count_if(F.col("word").isNotNull() & (F.col("count") == 1))).first()
    ends, words = ends or 0, words or 0
    tokens, kinds = ends + words, kinds + (ends > 0)
    if words:
        scores = fit_pieces(counts, scores, turns)
    model = spark.sparkContext.broadcast(Lattice(scores))
    end_share = (ends + 1) / (tokens + 2)
    unseen_share = (once + 1) / (words + 1)  # words seen once tell how many are yet unseen

    added = [StructField(n, t()) for n, t in (("n_tokens", LongType), ("n_known", LongType), ("train_tokens", LongType),
                                              ("base_score", DoubleType), ("score", DoubleType))]
    schema = extended_schema(docs, added)
    dealt = deal_into_shards(docs.drop(*(f.name for f in added)), shard_bytes)

    def list_words(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the shard before has left
        found = [_distinct(part)[0] for _, part in pieces(table["text"].combine_chunks())]
        names = pa.chunked_array(found, pa.string()).unique()
        return pa.table({"_shard": np.full(len(names), table["_shard"][0].as_py()), "word": names})

    def add_scores(batches):
        for batch in batches:
            log_p = model.value.log_probabilities(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(log_p)], ["word", "count", "log_p"])

    used = dealt.groupBy("_shard").applyInArrow(list_words, "_shard long, word string")
    known = counts.where("word is not null").mapInArrow(add_scores, "word string, count long, log_p double")
    looked_up = used.join(known, "word", "left").select("_shard", "word", "count", "log_p")

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        names = pa.concat_arrays([pa.array([], pa.string()), *found["word"].chunks])
        hashes = _hashed(names)[1] if len(names) else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        count = found["count"].fill_null(0).to_numpy()
        log_p = found["log_p"].to_numpy().copy()
        unseen = np.flatnonzero(count == 0)
        log_p[unseen] = model.value.log_probabilities(names.take(pa.array(unseen)).to_pylist())
        whole = np.full(len(count), -np.inf)  # an unseen word is no piece of its own
        np.log(count * (1 - unseen_share) / max(words, 1), out=whole, where=count > 0)
        log_p = np.logaddexp(whole, log_p + math.log(unseen_share))
        base = np.log10((count + 1) / (tokens + kinds + 1))
        parts = []
        for _, part in pieces(table["text"].combine_chunks()):
            used, used_hashes = _hashed(part)
            distinct, number = np.unique(used_hashes, return_inverse=True)
            at = order[np.searchsorted(hashes, distinct, sorter=order)][number]
            text, n = used.texts(), np.diff(used.bounds)
            sums = [np.bincount(text, weights=v[at], minlength=len(n)) for v in (count > 0, base, log_p)]
            parts.append((n, *sums))
        n, seen, words_base, words_log_p = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0)] * 4
        new = {"n_tokens": pa.array(n.astype(np.int64) + 1), "n_known": pa.array(seen.astype(np.int64) + (ends > 0)),
               "train_tokens": pa.array(np.full(len(n), tokens)),
               "base_score": pa.array(words_base + math.log10((ends + 1) / (tokens + kinds + 1))),
               "score": pa.array((words_log_p + n * math.log(1 - end_share) + math.log(end_share)) / math.log(10))}
        return pa.table({f.name: new[f.name] if f.name in new else table[f.name] for f in schema})

    return dealt.groupBy("_shard").cogroup(looked_up.groupBy("_shard")).applyInArrow(score, schema)


def held_out() -> Column:
    """One document in seven, by a checksum of its id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def run_text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under the word counts and under the subword model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return score_texts(docs, ~held_out(), vocabulary).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
