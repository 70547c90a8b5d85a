"""The prefix tree against a plain tree built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from hirewise.llm import prefix_tree


def brute_force(turns, ids=()):
    told = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(told.get(c, []))] for c in {*told, *ids}}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


SCHEMA = "conv_id long, turn long, role string, text string, depth string"


@pytest.mark.parametrize("queue_rows", [100_000, 2])
def test_tree_equals_brute_force(spark, queue_rows):
    # Made-up chat turns: few different ones, so that conversations share beginnings and many are copies.
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é日", "", None]), "x")
            for c in range(1, 90) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "again", "x") for c in range(100, 160) for t in range(3)]
    rows += [(200, None, "user", "no number", "x"), (200, 0, "user", "first", "x"), (None, 0, "user", "nobody", "x"),
             (201, 0, "user", "twice", "x"), (201, 0, "user", "twice", "x")] + [(-7, t, "user", "long", "x") for t in range(300)]
    ids = [(500,), (None,), (1,), (501,)]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ids, "conv_id long"), queue_rows)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force([r[:4] for r in rows], [500, 501])


def test_one_conversation_and_none(spark):
    one = [(3, 0, "user", "hello", "x")]
    found = prefix_tree.prefix_tree(spark.createDataFrame(one, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force([r[:4] for r in one])
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_returns_items_in_order():
    rng = random.Random(1)
    queue, items = prefix_tree.SpillingQueue(10), [(rng.randint(0, 50), i) for i in range(500)]
    for item in items[:300]:
        queue.push(item)
    out = [queue.pop() for _ in range(100)]
    for item in items[300:]:
        queue.push(item)
    assert out == sorted(items[:300])[:100]
    assert [queue.pop() for _ in range(400)] == sorted(set(items) - set(out))
    assert queue.first() is None
