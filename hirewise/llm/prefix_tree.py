"""The tree of shared beginnings of conversations, with totals over every subtree.

A node is a distinct sequence of first turns; what several conversations share
needs to be computed only once. Totals flow from the deepest nodes upwards:

1. Nodes with more members than the square root of all rows form the top of the
   tree. There are at most as many of them as that root, so one task holds them.
   Every subtree that hangs below the top is a shard, and no larger than that
   root times the depth.
2. Spark sorts the nodes of each shard by falling depth. A task reads them in this
   order and sends each node's totals to its parent through a priority queue that
   spills to disk, so a task keeps no tree in memory.
3. The totals of the shards' roots are added up for each node of the top, and the
   same pass runs over the top.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewise.operators.lineage import cut_lineage
from hirewise.operators.partitioning import parallelism

ROOT = bytes(16)
#: Messages that a queue keeps in memory.
QUEUE_ROWS = 100_000
_RECORD = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_TREE = f"{_RECORD}, parent_conv_id long, above binary"
_NAMES = [part.split()[0] for part in _TREE.split(", ")]


class SpillingQueue:
    """A priority queue that writes sorted runs to temporary files once it holds ``limit`` items."""

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.items, self.heads = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            run = tempfile.TemporaryFile()
            for each in sorted(self.items):
                pickle.dump(each, run)
            run.seek(0)
            self.items = []
            self._advance(run, len(self.heads))

    def _advance(self, run, number: int) -> None:
        try:
            heapq.heappush(self.heads, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def first(self) -> tuple | None:
        """The least item, which stays in the queue."""
        return min((heap[0] if heap is self.items else heap[0][0] for heap in (self.items, self.heads) if heap), default=None)

    def pop(self) -> tuple:
        if self.heads and not (self.items and self.items[0] <= self.heads[0][0]):
            item, number, run = heapq.heappop(self.heads)
            self._advance(run, number)
            return item
        return heapq.heappop(self.items)


def pass_upwards(nodes: Iterable[tuple], limit: int = QUEUE_ROWS) -> Iterator[tuple]:
    """Finished rows of one tree or shard, given its nodes by falling depth, then by key.

    A node is (depth, key, parent key, least member, members, code points of the
    last text, digest, children, leaves, saved); the last three count what other
    shards have already added up below it.
    """
    queue = SpillingQueue(limit)
    for depth, key, parent, conv, members, chars, digest, children, leaves, saved in nodes:
        while (message := queue.first()) and message[:2] == (-depth, key):
            child = queue.pop()[2]
            yield *child, conv, None
            children, leaves, saved = children + 1, leaves + child[4], saved + child[5]
        saved += (members - 1) * chars
        queue.push((1 - depth, parent or b"", (conv, depth, members, children, leaves or 1, saved, digest)))
    while message := queue.first():
        yield *queue.pop()[2], None, message[1] or None


def _digest(ids: Iterable[str]) -> str:
    """SHA-256 of comma-joined texts, without joining them."""
    out = hashlib.sha256()
    for i, text in enumerate(ids):
        out.update(f",{text}".encode() if i else text.encode())
    return out.hexdigest()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield _batch(part, names, types)
            part = []
    if part:
        yield _batch(part, names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _tree_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    return _batches(rows, _NAMES, [pa.int64()] * 6 + [pa.string(), pa.int64(), pa.binary()])


def _members(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Nodes from the rows of their members: (depth, node, parent, chars, conv_id, ends), sorted."""
    for (depth, key, parent, chars), members in groupby(rows, lambda row: row[:4]):
        first, n = None, 0

        def ended() -> Iterator[str]:
            nonlocal first, n
            for *_, conv, ends in members:
                first, n = conv if first is None else first, n + 1
                if ends:
                    yield str(conv)

        digest = _digest(ended())
        yield depth, key, parent, first, n, chars, digest, 0, 0, 0


def _binary(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))


def beginnings(turns: DataFrame) -> DataFrame:
    """One row for every turn: the node that the conversation has reached with it, and that node's parent.

    A node's key combines hashes of all turns so far with their places.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    hashes = [F.xxhash64(F.lit(seed), "depth", "said") for seed in (1, 2)]
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text[1]).alias("chars"),
        F.unhex(F.sha2(F.concat(F.length(text[0]).cast("string"), F.lit(":"), *text), 256)).alias("said"),
    ).withColumns({"depth": F.row_number().over(order), "ends": F.lead(F.lit(1)).over(order).isNull()})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = [F.bit_xor(h).over(so_far) for h in hashes]
    return steps.select(
        "conv_id", "depth", "chars", "ends", _binary(*keys).alias("node"),
        _binary(*(k.bitwiseXOR(h) for k, h in zip(keys, hashes))).alias("parent"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids in ``ends`` (node, conv_id) for each node, in rising order.

    Ranges of ids are joined first, so a node at which very many conversations
    end reaches its one task as a few long texts.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    texts = ends.repartitionByRange(parallelism(ends), "node", "conv_id").groupBy(
        "node", F.spark_partition_id().alias("part")).agg(ids.alias("ids")).select(
        "node", F.element_at("ids", 1).alias("first"), F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key, _digest(text for *_, text in group)) for key, group in groupby(_rows(batches), lambda row: row[0]))
        return _batches(rows, ["node", "ends_sha256"], [pa.binary(), pa.string()])

    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), with its subtree's totals.

    Turns follow ``turn``, null first; equal ones follow a hash of their content.
    A null role or text counts as empty, and rows without a conv_id are left out.
    ``conversations`` (conv_id) may name more conversations: those without turns
    belong to the root only. An empty table gives an empty tree.

    Columns: ``conv_id``, the least member; ``depth``, the number of turns;
    ``parent_conv_id``, the least member of the parent (null for the root);
    ``n_convs`` members; ``n_children``; ``n_leaves`` in the subtree;
    ``saved_tokens``, the code points that sharing saves in the subtree;
    ``ends_sha256``, a digest of the members that end at the node.
    """
    spark = turns.sparkSession
    steps = cut_lineage(beginnings(turns))
    whole = steps.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        whole = whole.unionByName(known.join(whole, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    whole = whole.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("chars"), "ends",
                         F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"))
    rows = steps.unionByName(whole)
    most = math.isqrt(rows.count())
    top = cut_lineage(rows.groupBy("node").agg(
        F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("members"), *(F.first(c).alias(c) for c in ("depth", "chars", "parent"))
    ).where((F.col("members") > most) | (F.col("depth") == 0)))
    # At most as many rows as the square root of all rows, plus one.
    in_top = F.broadcast(top.select("node"))
    below = steps.join(in_top, "node", "left_anti")
    shards = below.join(in_top.withColumnRenamed("node", "parent"), "parent", "left_semi").select("conv_id", F.col("node").alias("shard"))

    def shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = groupby(_rows(batches), lambda row: row[0])
        return _tree_batches(out for _, group in shards for out in pass_upwards(_members(row[1:] for row in group), queue_rows))

    low = cut_lineage(
        below.join(shards, "conv_id").select("shard", "depth", "node", "parent", "chars", "conv_id", "ends")
        .repartition(parallelism(steps), "shard").sortWithinPartitions("shard", F.desc("depth"), "node", "conv_id")
        .mapInArrow(shard_rows, _TREE))
    sums = low.where("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    digests = _end_digests(rows.where("ends").join(in_top, "node", "left_semi").select("node", "conv_id"))

    def top_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tree_batches(pass_upwards(_rows(batches), queue_rows))

    high = top.join(sums, "node", "left").join(digests, "node", "left").select(
        "depth", "node", "parent", "least", "members", "chars", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved"))
    ).repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(top_rows, _TREE)
    parents = F.broadcast(top.select(F.col("node").alias("above"), "least"))
    return low.join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least")).unionByName(
        high.withColumn("least", F.lit(None).cast("long"))).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
