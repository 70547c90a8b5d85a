"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from hirewise.llm import spelling_variants


def one_edit(a, b):
    """Every word that one edit makes of the shorter one, by trying all places."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, least_size=6, least_count=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_size and n >= least_count}
    form, near = {}, {w: [v for v in words if one_edit(w, v)] for w in words}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


def found(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


def test_variants_equal_comparing_all_pairs(spark):
    # Made-up words with typing errors of every kind, in chains of frequency too.
    rng = random.Random(2)
    words = ["abcdef", "abababab", "Éléphant", "éléphant", "straßen", "aaaaaa", "aaaaaaa", "aaaaaaaa", "ab", "abcdefghijkl"]
    for word in list(words):
        for _ in range(40):
            at = rng.randrange(len(word) + 1)
            words.append(word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randint(0, 1):])
    texts = [" ".join([w] * rng.choice([1, 5, 25, 130, 700])) + rng.choice(["", ".", " 12"]) for w in words]
    texts += [None, "", "×÷ĀĀ日本 abcdef-abcdef", "abcdef " * 3, "abcdef " * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert found(spelling_variants.spelling_variants(docs)) == brute_force(texts)


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []


def test_short_words_are_compared_too(spark):
    words = ["".join(p) for n in (2, 3, 4, 5) for p in random.Random(n).choices(
        [a + b * (n - 1) for a in "abc" for b in "abc"] + ["abcde"[:n], "bcdea"[:n]], k=30)]
    docs = spark.createDataFrame([(w,) for w in words], "text string")
    assert found(spelling_variants.spelling_variants(docs, 2, 1)) == brute_force(words, 2, 1)
