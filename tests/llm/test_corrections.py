"""Long, unequal and odd inputs of the corpus operators, and the stages of the pipeline."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirewise.llm import byte_pair_encoding, nearest_vectors, quality, subword_likelihood, toxicity
from tests.llm.conftest import prose


def test_long_texts_come_back_from_their_ids(tokenizers_dir):
    with open(f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        codec = byte_pair_encoding.BytePairCodec(file.read(), byte_pair_encoding.SPLIT_PATTERN)
    texts = [prose(i, 30_000) for i in range(12)] + ["", "é" * 50_000, prose(1, 700_000)]
    assert [t.decode() for t in codec.decode(codec.encode(texts))] == texts
    assert len(texts[-1]) > 4_000_000


def plain_log_probability(scores, word):
    """Sum over all cuts, computed with whole probabilities as far as floats reach, then scaled."""
    text, total, scale = "▁" + word, [1.0], 0.0
    unknown = subword_likelihood.UNKNOWN_SHARE / subword_likelihood.CHARACTERS
    for end in range(1, len(text) + 1):
        here = sum(total[s] * math.exp(scores[text[s:end]]) for s in range(max(0, end - 20), end) if text[s:end] in scores)
        total.append(here + (total[end - 1] * unknown if text[end - 1] not in scores else 0))
        if total[-1] < 1e-200:
            total, scale = [t * 1e150 for t in total], scale - 150 * math.log(10)
    return math.log(total[-1]) + scale


def test_scores_equal_a_plain_sum_over_all_cuts(spark, tokenizers_dir):
    scores = subword_likelihood.read_pieces(f"{tokenizers_dir}/piece_bpe_32k.model")
    rng = random.Random(7)
    long_words = ["".join(rng.choices("etaoin日é", k=k)) for k in (1, 7, 180, 3000)]
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(long_words)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in subword_likelihood.score_texts(docs, F.lit(False), scores).collect()}
    for i, word in enumerate(long_words):
        # Without training texts all words are unseen, and one token in two is an end.
        wanted = plain_log_probability(scores, word) + 2 * math.log(0.5)
        assert math.isclose(found[i] * math.log(10), wanted, rel_tol=1e-9)


def test_expected_uses_cover_each_letter_once(tokenizers_dir):
    lattice = subword_likelihood.Lattice(subword_likelihood.read_pieces(f"{tokenizers_dir}/piece_bpe_32k.model"))
    lengths = np.array([*map(len, lattice.nodes), 1])  # an unknown character is one letter
    for word in ("a", "thentiononly", "日日é", "inging" * 9, "日" * 40, "etaoin日é\U0001F600" * 400):
        assert math.isclose(lattice.expected([word]) @ lengths, len(word) + 1, rel_tol=1e-9)


def test_vectors_of_another_length_change_nothing(spark):
    points = np.random.default_rng(2).normal(size=(60, 8)).tolist()
    rows = list(enumerate(points))
    odd = [(1000, [1.0] * 9), (1020, [2.0] * 9), (1040, [1.0])]

    def found(more):
        df = spark.createDataFrame(rows + more, "vec_id long, embedding array<double>")
        return {tuple(r) for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()}

    extra = found(odd) - found([])
    assert found([]) <= found(odd) and {r[:3] for r in extra} == {(1000, 1, 1020), (1020, 1, 1000)}


def test_short_terms_match_whole_words_only():
    terms = toxicity.automaton({"zug": 2.0, "vile": 3.0}, ("vile weed",))
    found = {t: toxicity.density(t, terms) for t in ("zug", "zugzwang", "vilest", "vile weed", "a zug", "")}
    assert found == {"zug": 2.0, "zugzwang": 0.0, "vilest": 3.0, "vile weed": 0.0, "a zug": 2.0 / 2 ** 0.5, "": 0.0}


def test_features_do_not_depend_on_how_texts_are_cut(monkeypatch, odd_docs):
    import pyarrow as pa
    texts = pa.array([r["text"] for r in odd_docs.collect()])
    whole = quality.features(texts)
    monkeypatch.setattr(quality, "pieces", lambda t: ((i, t.slice(i, 1)) for i in range(len(t))))
    assert np.array_equal(whole, quality.features(texts)) and quality.features(texts[:0]).shape == (0, quality.FEATURES)


@pytest.fixture(scope="module")
def pipeline_docs(spark):
    """Made-up documents: good ones, copies, shouting, a shared passage, benchmark text; and columns named like results."""
    passage, item = prose(91, 60), prose(92, 40)
    texts = [prose(i, 300) for i in range(30)] + [prose(3, 300)] * 3 + ["BUY NOW !!! | " * 40] * 2
    texts += [f"{prose(60 + i, 200)} {passage} {prose(80 + i, 200)}" for i in range(2)] + [f"{item} {prose(77, 50)}", None, "", ""]
    rows = [(i, t, f"k{i}", i, [i]) for i, t in enumerate(texts)]
    return passage, item, spark.createDataFrame(rows, "doc_id long, text string, keep string, n_words int, items array<int>")


def test_stages_keep_what_they_should(spark, pipeline_docs, tmp_path, tokenizers_dir):
    passage, item, docs = pipeline_docs
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = {r["doc_id"]: r for r in docs.collect()}

    def run(stage, df):
        out = spark.createDataFrame(
            stage(spark, df, str(tmp_path)).collect(), df.schema)
        rows = {r["doc_id"]: r for r in out.collect()}
        assert all((r["keep"], r["n_words"], r["items"]) == (given[i]["keep"], i, [i]) for i, r in rows.items())
        return out, rows

    good, rows = run(corpus_pipeline.keep_good_text, docs)
    assert set(rows) == set(range(33)) | {35, 36, 37}
    single, rows = run(corpus_pipeline.drop_near_copies, good)
    assert set(rows) == set(range(30)) | {35, 36, 37}
    cut, rows = run(corpus_pipeline.cut_repeated_passages, single)
    assert all(passage not in r["text"] for r in rows.values())
    assert all(rows[i]["text"] == given[i]["text"] for i in range(30)) and len(rows[35]["text"].split()) == 400
    clean, rows = run(corpus_pipeline.drop_contaminated, cut)
    assert set(rows) == set(range(30)) | {35, 36}
    last = corpus_pipeline.tokenize(spark, clean, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in last} == {i: r["text"] for i, r in rows.items()}
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in last)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
        stage(spark, docs, str(tmp_path)).collect()
