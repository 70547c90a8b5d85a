"""Each corpus operator against a brute-force version on small, odd rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirewise.llm import (
    benchmark_search, byte_pair_encoding, license_scan, nearest_vectors, quality, repeated_passages, simhash_dedup,
    subword_likelihood, token_counts, toxicity,
)
from hirewise.llm.components import _with_least, connected_components
from tests.llm.conftest import prose


def texts(df):
    return [(r["text"] or "") for r in df.collect()]


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "node long, other long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 55: 50, 60: 50}


def test_components_never_broadcast_links(spark, capsys):
    _with_least(spark.createDataFrame([(2, 1), (3, 1)], "node long, other long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_keys_are_never_broadcast(spark, capsys):
    nodes = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long")
    simhash_dedup.near_links(nodes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert set(map(tuple, simhash_dedup.near_links(nodes).collect())) == {(1, 3), (1, 1 << 40), (3, 1 << 40)}


def test_one_row_stays_of_each_group(spark):
    # Made-up rows: repeated ones, equal ids with other texts, and several without an id.
    a, b, c, d = (prose(i, 60) for i in range(20, 24))
    rows = [(1, a), (1, a), (5, a), (1, b), (None, c), (None, c), (None, d), (7, d), (7, d), (None, b)]
    kept = simhash_dedup.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (7, d)])


def test_keys_meet_for_every_pair_within_four_bits():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.int64)
    for wrong in range(1, 5):
        flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, wrong, replace=False).astype(np.uint64))
                          for _ in prints])
        other = (prints.view(np.uint64) ^ flips).view(np.int64)
        mine, theirs = simhash_dedup.keys(prints, False), simhash_dedup.keys(other, True)
        assert all(set(a) & set(b) for a, b in zip(mine.tolist(), theirs.tolist()))


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    base = prose(5, 400).split()
    near = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(0, 400, 40)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    rows = simhash_dedup.near_duplicate_components(docs).collect()
    prints = [(r["doc_id"], r["fingerprint"] & (1 << 64) - 1) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, b in enumerate(prints) if (a[1] ^ b[1]).bit_count() <= 4) for a in prints]
    least = defaultdict(lambda: math.inf)
    for (doc, _), g in zip(prints, group):
        least[g] = min(least[g], math.inf if doc is None else doc)
    assert [r["component_id"] or math.inf for r in rows] == [least[g] for g in group]
    assert len(rows) == docs.count()


@pytest.mark.parametrize("shard_bytes", [6_000_000, 4000])
def test_repeated_passages_equal_counting_all_windows(odd_docs, shard_bytes):
    found = repeated_passages.remove_repeated_passages(odd_docs, shard_bytes=shard_bytes).collect()
    split = [t.encode().split() for t in texts(odd_docs)]
    windows = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    wanted = []
    for words in split:
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        wanted.append((len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    assert sorted((r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == sorted(wanted)


@pytest.mark.parametrize("block_bytes", [4_000_000, 150])
def test_benchmark_words_equal_naive_search(spark, odd_docs, block_bytes):
    docs = odd_docs.drop("ids")
    long_text = texts(docs)[1].split()
    items = [(1, " ".join(long_text[5:25])), (2, "only"), (3, None), (4, "..."), (5, prose(1, 13)), (None, "three"), (6, "same same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_search.mark_benchmark_words(docs, benchmark, block_bytes=block_bytes).collect()
    wanted = []
    for text in texts(docs):
        words, hit, names = benchmark_search.folded_words(text), set(), set()
        for item, other in items:
            pattern = benchmark_search.folded_words(other or "") if item else []
            n = min(13, len(pattern))
            for i in range(len(pattern) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == pattern[i:i + n]:
                        hit.update(range(at, at + n))
                        names.add(str(item))
        wanted.append((len(words), len(hit), sorted(names)))
    key = repr
    assert sorted(((r["n_words"], r["n_hit"], r["items"]) for r in found), key=key) == sorted(wanted, key=key)


def test_byte_pair_codec_equals_library(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = byte_pair_encoding.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_pair_encoding.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pair_encoding.decode(byte_pair_encoding.encode(odd_docs, path), path).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    both = byte_pair_encoding.round_trip(odd_docs, path).select("text", "ids", "decoded").collect()
    assert all(r["ids"] == library.encode_ordinary(r["text"] or "") and r["decoded"].decode() == (r["text"] or "") for r in both)


def test_token_counts_equal_library(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd_docs, path, chunk=200, overlap=20).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def nearest_lists(df, **sizes):
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0, **sizes).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    return found


def brute_force(points, query):
    product = (points * points[query]).sum(axis=1)
    return [i for i in np.lexsort((np.arange(len(points)), -product)).tolist() if i != query][:20]


def test_one_long_vector_hides_no_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(1500, 64))
    points[7] *= 1e4
    df = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = nearest_lists(df, block_rows=400, chunk_queries=30)
    assert found == {query: brute_force(points, query) for query in range(0, 1500, 20)}


def test_few_vectors_are_all_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(15, 16))
    points[1:] = -np.abs(points[1:])
    points[0] = np.abs(points[0])  # opposite to all others
    df = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    assert nearest_lists(df) == {0: brute_force(points, 0)} and len(brute_force(points, 0)) == 14


def test_nearest_vectors_reach_most_of_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16)).round(3)
    points[100:140] = points[100]  # ties
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(list(enumerate(points.tolist())) + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0, block_rows=400, chunk_queries=30).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for query in range(0, 1500, 20):
        product = (points * points[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -product)) if i != query][:20]
        hits += len(set(best) & set(found[query]))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 75 * 20


def test_likelihood_sums_over_all_cuts(monkeypatch):
    weights = {"▁": 0.1, "▁a": 0.2, "a": 0.3, "b": 0.2, "ab": 0.2}
    lattice = subword_likelihood.Lattice({p: math.log(w) for p, w in weights.items()})

    def cuts(text):  # every way to cut it, one by one
        if not text:
            return [(1.0, [])]
        unknown = [] if text[0] in weights else [(text[0], math.exp(lattice.scores[-1]))]
        starts = [(p, w) for p, w in weights.items() if text.startswith(p)] + unknown
        return [(w * q, [p, *rest]) for p, w in starts for q, rest in cuts(text[len(p):])]

    words = ["b", "ab", "aab", "ab", "", "a\U0001F600b", "x", "babaabab"]
    plain = [math.log(sum(q for q, _ in cuts("▁" + w))) for w in words]
    np.testing.assert_allclose(lattice.log_probabilities(words), plain)
    expected = Counter()
    for w, log_p in zip(words, plain):
        for q, parts in cuts("▁" + w):
            for p in parts:
                expected[p] += q / math.exp(log_p)
    uses = lattice.expected(words)
    np.testing.assert_allclose([uses[lattice.nodes[p]] for p in weights], [expected[p] for p in weights])
    monkeypatch.setattr(subword_likelihood, "LETTERS_AT_ONCE", 4)  # words longer than a table
    np.testing.assert_allclose(lattice.log_probabilities(words), plain)
    assert lattice.log_probabilities([]).tolist() == [] and lattice.expected([]).sum() == 0


def test_likelihood_counts(odd_docs, tokenizers_dir):
    vocabulary = subword_likelihood.read_pieces(f"{tokenizers_dir}/piece_bpe_32k.model")
    rows = subword_likelihood.score_texts(odd_docs, F.col("doc_id") < 8, vocabulary).collect()
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    split = [(r, (r["text"] or "").encode().translate(lower).split() + [None]) for r in rows]
    counts = Counter(w for r, words in split if r["doc_id"] and r["doc_id"] < 8 for w in words)
    for row, words in split:
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_license_notices_with_small_changes(spark):
    docs = spark.createDataFrame([
        (1, f"{prose(8, 50)} Released under the MIT License. {prose(9, 9)}"), (2, None), (3, prose(1, 40)),
        (4, "this work is licenced under the gnu general public license, version 3")], "doc_id long, text string")
    found = {r["doc_id"]: [(m["license"], m["first_word"], m["after_word"]) for m in r["licenses"]]
             for r in license_scan.find_licenses(docs).collect()}
    assert found == {1: [("MIT", 50, 55)], 2: [], 3: [], 4: [("GPL-3.0", 0, 12)]}


def test_whole_licenses_and_headers(spark):
    known = [(name, text) for name, text in license_scan.known_templates()]
    docs = spark.createDataFrame(
        [(i, f"{prose(i, 30)} {text} {prose(i, 9)}") for i, (_, text) in enumerate(known)], "doc_id long, text string")
    found = {r["doc_id"]: [(m["license"], m["first_word"], m["coverage"]) for m in r["licenses"]]
             for r in license_scan.find_licenses(docs).collect()}
    assert found == {i: [(name, 30, 1.0)] for i, (name, _) in enumerate(known)}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "All-rights-reserved"} <= {n for n, _ in known}


def test_license_body_in_a_source_comment(spark):
    body = """/* Permission is hereby granted, free of charge, to any person obtaining a copy
     * of this software and associated documentation files (the "Software"), to deal
     * in the Software without restriction, including without limitation the rights
     * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
     * copies of the Software, and to permit persons to whom the Software is
     * furnished to do so, subject to the following conditions:
     * The above copyright notice and this permission notice shall be included in all
     * copies or substantial portions of the Software.
     * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
     * IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
     * FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
     * AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY. */"""
    docs = spark.createDataFrame([(1, body)], "doc_id long, text string")
    assert [m["license"] for m in license_scan.find_licenses(docs).first()["licenses"]] == ["MIT"]


def test_license_notices_in_direct_succession(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License. " * 3)], "doc_id long, text string")
    found = license_scan.find_licenses(docs).first()["licenses"]
    assert [(m["license"], m["first_word"], m["after_word"]) for m in found] == [("MIT", 0, 5), ("MIT", 5, 10), ("MIT", 10, 15)]


def test_toxicity_sees_through_disguise(spark):
    # Made-up insults stand for toxic text.
    docs = [(i, prose(i, 60) + (" you vilegrub" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    tests = [(900, prose(900, 50) + " V1l3grub"), (901, prose(901, 50)), (902, None)]
    df = spark.createDataFrame([d[:2] for d in docs] + tests, "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in docs] + [(901, None)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(df, labels).collect()}
    assert score[900] > 0.5 > max(score[901], score[902])


def test_quality_against_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = quality.score_quality(docs).join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").collect()
    assert np.mean([r["keep"] == (r["quality"] == 1) for r in rows]) > 0.95
    assert all(r["keep"] for r in rows if r["quality"] == 1)


def test_odd_and_empty_tables(spark, odd_docs, tokenizers_dir):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vocabulary = subword_likelihood.read_pieces(f"{tokenizers_dir}/piece_bpe_32k.model")
    runs = [
        lambda d: simhash_dedup.near_duplicate_components(d), repeated_passages.remove_repeated_passages,
        lambda d: benchmark_search.mark_benchmark_words(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
        lambda d: byte_pair_encoding.encode(d, f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"),
        lambda d: token_counts.count_tokens(d, f"{tokenizers_dir}/byte_bpe_50k.json"),
        license_scan.find_licenses, quality.score_quality, lambda d: toxicity.score_toxicity(d, labels),
        lambda d: subword_likelihood.score_texts(d, F.lit(True), vocabulary),
    ]
    for run in runs:
        assert run(odd_docs).count() == odd_docs.count()
        assert run(odd_docs.limit(0)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(vectors, F.lit(True)).count() == 0
