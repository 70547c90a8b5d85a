"""Removal of repeated bytes against a dictionary of all strings."""

import random

import numpy as np
import pytest

from hirewise.llm import repeated_bytes
from tests.llm.conftest import prose


def test_cover_has_every_difference():
    cover, period = repeated_bytes.COVER, repeated_bytes.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("block", [1, 50, 500_000])
def test_first_places_equal_a_dictionary(block):
    rng = random.Random(block)
    for size in (100, 101, 180, 700, 3000):
        for letters in ("a", "ab", "abcdefgh", "\0\xff"):
            text = "".join(rng.choices(letters, k=size))
            for _ in range(5):  # copies with an edit or none
                at = rng.randrange(size)
                text += text[at:] + rng.choice(["", "x"]) + text[:at]
                text = text[:4 * size]
            data = text.encode("latin-1")
            starts = sorted(rng.sample(range(len(data) - 99), k=(len(data) - 98) // 2))
            seen, wanted = set(), []
            for i in starts:
                wanted.append(data[i:i + 100] not in seen)
                seen.add(data[i:i + 100])
            found = repeated_bytes.first_places(np.frombuffer(data, np.uint8), np.array(starts, np.int64), 100, block)
            assert found.tolist() == wanted


def brute_force(rows, length=100):
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        out.append((doc, len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes", [6_000_000, 3000])
def test_removal_equals_a_dictionary(spark, odd_docs, shard_bytes):
    # Besides the odd rows: a periodic text, near copies, copies under smaller ids, and letters cut in two.
    base = prose(8, 150)
    rows = [(40 + i, base[:i * 20] + "é" * (i % 3) + base[i * 20:]) for i in range(30)] + [(-1, base), (20, "ab" * 55), (21, "é" * 400)]
    rows += [(22, prose(3, 3000)[700:2000]), (23, f"{base[:99]}|{base[:100]}|{base[5:110]}")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    docs = docs.selectExpr("doc_id", "text", "'x' AS n_bytes", "doc_id AS row", "1 AS start")
    found = repeated_bytes.remove_repeated_bytes(docs, shard_bytes=shard_bytes).collect()
    wanted = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found), key=str) == wanted
    assert all(r["row"] == r["doc_id"] for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.remove_repeated_bytes(docs).collect() == []
