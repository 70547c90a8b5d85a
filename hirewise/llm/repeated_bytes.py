"""Removal of byte strings that a corpus has already had, found by sorting suffixes.

A string of ``length`` bytes goes wherever it starts again after its first place.
Only strings that may recur are sorted, and never all at once:

1. Every window of ``length`` bytes picks the phrase of ``PHRASE`` bytes in it with the
   least hash; equal windows pick equal phrases. Documents lie in shards of bounded
   size. Phrases are counted over all shards, and windows whose phrase occurs once
   are done with: they stay.
2. The stretches around all other phrases are dealt into buckets by phrase, each
   distinct stretch once with its first place. A task sorts the suffixes of one
   bucket, block by block of their first bytes. Ties of more than ``PERIOD`` bytes are
   resolved by ranks of a sample: for any two places in the text, a difference
   cover has one distance below ``PERIOD`` at which both are in the sample. Only the
   ranks of the sample and one block are held in memory.
3. The first place of each distinct window goes back to its shard. All other windows
   with recurring phrases are repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from hirewise.llm.columns import extended_schema
from hirewise.llm.word_hashes import mix
from hirewise.operators.partitioning import parallelism

LENGTH = 100
PHRASE = 32
SHARD_BYTES = 6_000_000
#: Shards that one task works on, one after another, at most.
SHARDS_A_TASK = 4
#: Windows that are hashed, and suffixes that are sorted, at a time.
BLOCK = 500_000
#: Every difference modulo the period is the difference of two members of the cover.
PERIOD, COVER = 32, (0, 1, 2, 3, 7, 11, 19)
_BASE = 0x9E3779B97F4A7C15


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Place of each remainder in the cover (or -1), and for two remainders the distance to a common sample."""
    place = np.full(PERIOD, -1)
    place[list(COVER)] = np.arange(len(COVER))
    shift = np.array([[next(d for d in range(PERIOD) if place[(i + d) % PERIOD] >= 0 and place[(j + d) % PERIOD] >= 0)
                       for j in range(PERIOD)] for i in range(PERIOD)])
    return place, shift


_PLACE, _SHIFT = _tables()


def _new_groups(*columns: np.ndarray) -> np.ndarray:
    """Number of each row's group, where equal neighbours form a group."""
    new = np.zeros(len(columns[0]), dtype=bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


class Suffixes:
    """Comparison of the suffixes of ``text``, up to ``length`` bytes or more."""

    def __init__(self, text: np.ndarray, length: int):
        self.length, n = length, len(text)
        self.padded = np.concatenate([text, np.zeros(length + 5 * PERIOD, np.uint8)])
        self.eights = np.ndarray(len(self.padded) - 7, ">u8", self.padded, strides=(1,))
        periods = n // PERIOD + 2
        sample = (np.arange(periods)[:, None] * PERIOD + np.array(COVER)).ravel()
        order, groups = self.sorted(sample)
        self.ranks = np.empty(len(sample), dtype=np.int64)
        self.ranks[order] = groups
        reach = PERIOD
        while reach < length:  # a sampled place is followed by another one at each multiple of the period
            step = reach // PERIOD * len(COVER)
            after = np.zeros(len(sample), dtype=np.int64)
            after[:-step or None] = self.ranks[step:] + 1
            keys = self.ranks * (len(sample) + 1) + after
            self.ranks = np.unique(keys, return_inverse=True)[1]
            reach *= 2

    def sorted(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the suffixes by their first ``PERIOD`` bytes, and the numbers of equal groups in it."""
        keys = [self.eights[np.minimum(starts + at, len(self.eights) - 1)].astype(np.uint64) for at in range(0, PERIOD, 8)]
        order = np.lexsort(keys[::-1])
        return order, _new_groups(*(key[order] for key in keys))

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        return self.ranks[starts // PERIOD * len(COVER) + _PLACE[starts % PERIOD]]

    def equal_groups(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts in the order of their suffixes, and a number for each distinct string of ``length`` bytes."""
        order, prefix = self.sorted(starts)
        starts = starts[order]
        part = prefix.copy()
        open_ = np.ones(len(starts), dtype=bool)
        while True:
            first = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(first, append=len(part))
            open_ &= np.repeat(sizes > 1, sizes)
            at = np.flatnonzero(open_)
            if not len(at):
                break
            pivot = starts[np.repeat(first + sizes // 2, sizes)[at]]
            mine = starts[at]
            shift = _SHIFT[mine % PERIOD, pivot % PERIOD]
            side = np.sign(self._rank(mine + shift) - self._rank(pivot + shift)) + 1
            keys = part[at] * 3 + side
            order = np.argsort(keys, kind="stable")
            starts[at] = mine[order]
            open_[at] = side[order] != 1
            finer = part * 3
            finer[at] = keys[order]
            part = _new_groups(finer)
        # The ranks also see bytes after the string, so neighbouring parts may hold equal strings.
        same = np.diff(part, prepend=-1) == 0
        at = np.flatnonzero(~same & (np.diff(prefix, prepend=-1) == 0))
        for offset in sorted({*range(PERIOD, self.length - 7, 8), self.length - 8}):
            at = at[self.eights[starts[at] + offset] == self.eights[starts[at - 1] + offset]]
        same[at] = True
        return starts, np.cumsum(~same)


def first_places(text: np.ndarray, starts: np.ndarray, length: int = LENGTH, block: int = BLOCK) -> np.ndarray:
    """For each of the rising ``starts``, whether its string of ``length`` bytes starts at none before it.

    ``length`` is ``PERIOD`` or more, and every string lies within ``text``.
    """
    first = np.zeros(len(text), dtype=bool)
    if not len(starts):
        return first[starts]
    suffixes = Suffixes(text, length)
    lead = text[starts].astype(np.uint16) << 8 | text[starts + 1]
    order = np.argsort(lead, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(lead[order])) + 1, len(order))
    at = 0
    while at < len(order):
        after = ends[max(np.searchsorted(ends, at + block, side="right") - 1, np.searchsorted(ends, at, side="right"))]
        sorted_, groups = suffixes.equal_groups(starts[order[at:after]])
        first[np.minimum.reduceat(sorted_, np.flatnonzero(np.diff(groups, prepend=0)))] = True
        at = after
    return first[starts]


def _joined(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes in a row, and where each one begins (with the end of the last)."""
    parts = [(t.as_py() or "").encode() for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _picked(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of windows that lie within one text: where they start, and the hash of the phrase that each picks.

    Last comes whether the window begins with that phrase.
    """
    phrase = min(PHRASE, length)
    for low in range(0, len(data) - length + 1, BLOCK):
        part = data[low : low + BLOCK + length - 1].astype(np.uint64) + np.uint64(1)
        hashes, size = part, 1
        while size < phrase:  # hashes of 2, 4, 8 ... bytes from those of half as many
            step = min(size, phrase - size)
            hashes = hashes[: len(hashes) - step] * np.uint64(pow(_BASE, size, 1 << 64) | 1) + hashes[step:]
            size += step
        hashes = mix(hashes)
        least, size, wide = hashes, 1, length - phrase + 1
        while size < wide:
            step = min(size, wide - size)
            least = np.minimum(least[: len(least) - step], least[step:])
            size += step
        starts = np.arange(low, low + len(least))
        ends = bounds[np.searchsorted(bounds, starts, side="right")]
        inside = starts + length <= ends
        yield starts[inside], least[inside], (hashes[: len(least)] == least)[inside]


def _stretches(starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first and the last of neighbouring starts with equal keys."""
    new = np.flatnonzero((np.diff(starts) != 1) | (np.diff(keys) != 0)) + 1
    return np.concatenate([[0], new]), np.append(new, len(starts)) - 1


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Drop from each ``text`` all bytes in strings of ``length`` bytes that also start earlier.

    Earlier means in a row with a smaller ``doc_id`` (null first, equal ones in any
    order), or in the same text further to the front. Strings are judged on the input
    and never cross texts. Each row of ``docs`` (doc_id, text and any others) gives one
    row. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed stretches) and
    ``kept``, the other bytes, which may cut characters; they replace columns of those
    names. A null text counts as empty.
    """
    added = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]
    schema = extended_schema(docs, added)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    tasks = max(parallelism(docs), shards // SHARDS_A_TASK)
    dealt = docs.drop(*(f.name for f in added)).withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_shard", F.pmod(F.xxhash64("_row"), F.lit(shards))).repartition(tasks, "_shard")

    def count_phrases(table: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for starts, keys, leads in _picked(*_joined(table["text"]), length):
            if len(starts):
                first, last = _stretches(starts, keys)
                # If a stretch goes on after a window that begins with the phrase, it has the phrase again.
                passed = np.concatenate([[0], np.cumsum(leads)])
                again = passed[last] > passed[first]
                found += [keys[first], keys[first[again]]]
        phrases, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.table({"_shard": np.full(len(phrases), table["_shard"][0].as_py()), "phrase": phrases.view(np.int64), "n": n})

    counts = dealt.groupBy("_shard").applyInArrow(count_phrases, "_shard long, phrase long, n long")
    recurring = counts.withColumn("n", F.sum("n").over(Window.partitionBy("phrase"))).where("n > 1").select("_shard", "phrase")

    def cut_stretches(table: pa.Table, phrases: pa.Table) -> pa.Table:
        known = np.sort(phrases["phrase"].to_numpy().view(np.uint64))
        places: dict[bytes, tuple] = {}
        if len(known):
            # Rows in their order, so that the first place of a stretch within the shard is kept.
            table = table.take(pc.sort_indices(
                table, [("doc_id", "ascending"), ("_row", "ascending")], null_placement="at_start"))
            data, bounds = _joined(table["text"])
            ids, rows, raw = table["doc_id"].to_pylist(), table["_row"].to_pylist(), data.tobytes()
            for starts, keys, _ in _picked(data, bounds, length):
                hit = _among(keys, known)
                starts, keys = starts[hit], keys[hit]
                if not len(starts):
                    continue
                first, last = _stretches(starts, keys)
                text = np.searchsorted(bounds, starts[first], side="right") - 1
                for at, end, t, key in zip(starts[first].tolist(), (starts[last] + length).tolist(), text.tolist(),
                                           keys[first].view(np.int64).tolist()):
                    places.setdefault(raw[at:end], (key, ids[t], rows[t], at - int(bounds[t])))
        key, doc, row, start = zip(*places.values()) if places else ((),) * 4
        return pa.table({"_shard": pa.array([table["_shard"][0].as_py()] * len(key) if key else [], pa.int64()),
                         "phrase": pa.array(key, pa.int64()), "doc": pa.array(doc, pa.int64()), "row": pa.array(row, pa.int64()),
                         "start": pa.array(start, pa.int64()), "bytes": pa.array(list(places), pa.binary())})

    stretches = dealt.groupBy("_shard").cogroup(recurring.groupBy("_shard")).applyInArrow(
        cut_stretches, "_shard long, phrase long, doc long, row long, start long, bytes binary")
    place = F.min(F.struct("doc", "row", "start", "_shard")).alias("place")
    buckets = stretches.withColumn("bucket", F.pmod("phrase", F.lit(shards))).repartition(tasks, "bucket").groupBy(
        "bucket", "bytes").agg(place).select("bucket", "bytes", "place.*")

    def sort_bucket(table: pa.Table) -> pa.Table:
        # In the order of their places, so that an earlier place has a smaller position in the joined text.
        order = pc.sort_indices(
            table, [(c, "ascending") for c in ("doc", "row", "start")], null_placement="at_start").to_numpy()
        row, start = table["row"].to_numpy(), table["start"].to_numpy()
        parts = table["bytes"].take(pa.array(order)).to_pylist()
        sizes = np.array([len(p) for p in parts])
        text, begins = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(parts)), sizes - length + 1)
        windows = np.arange(len(owner)) + owner * (length - 1)
        new = np.flatnonzero(first_places(text, windows, length))
        first, last = _stretches(windows[new], owner[new]) if len(new) else (new, new)
        owned = owner[new[first]]
        at = order[owned]
        from_ = start[at] + windows[new[first]] - begins[owned]
        return pa.table({"_shard": table["_shard"].to_numpy()[at], "row": row[at], "start": from_, "end": from_ + last - first + 1})

    firsts = buckets.groupBy("bucket").applyInArrow(sort_bucket, "_shard long, row long, start long, end long")
    notes = firsts.unionByName(recurring.select("_shard", F.col("phrase").alias("start")), allowMissingColumns=True)

    def remove(table: pa.Table, notes: pa.Table) -> pa.Table:
        data, bounds = _joined(table["text"])
        place = notes["row"].is_valid()
        known = np.sort(notes.filter(pc.invert(place))["start"].to_numpy().view(np.uint64))
        new = notes.filter(place)
        begin = {row: at for row, at in zip(table["_row"].to_pylist(), bounds.tolist())}
        offset = np.array([begin[row] for row in new["row"].to_pylist()], dtype=np.int64)
        edges = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(edges, offset + new["start"].to_numpy(), 1)
        np.add.at(edges, offset + new["end"].to_numpy(), -1)
        stays = np.cumsum(edges) > 0
        edges = np.zeros(len(data) + 1, dtype=np.int64)
        for starts, keys, _ in _picked(data, bounds, length):
            gone = starts[_among(keys, known) & ~stays[starts]]
            edges[gone] += 1
            edges[gone + length] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        n_removed, n_spans, kept = [], [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            part = gone[low:high]
            n_removed.append(int(part.sum()))
            n_spans.append(int(np.count_nonzero(np.diff(part.astype(np.int8), prepend=0) == 1)))
            kept.append(data[low:high][~part].tobytes())
        result = {"n_bytes": pa.array(np.diff(bounds)), "n_removed": pa.array(n_removed, pa.int64()),
                  "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())}
        return pa.table({f.name: result[f.name] if f.name in result else table[f.name] for f in schema})

    return dealt.groupBy("_shard").cogroup(notes.groupBy("_shard")).applyInArrow(remove, schema)


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many of them the corpus has had before, and a digest of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
