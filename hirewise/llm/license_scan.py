"""Licenses and license notices in texts, found by winnowed fingerprints and banded alignment.

Templates are whole license texts, the headers that licenses ask to put into
source files, and short notices. Each template's word triples are winnowed: of
neighbouring triples the one with the least hash stays. An inverted index of
these leads from a triple in a text to template positions. Matches near one
diagonal are a candidate, and the template is aligned with the text inside a
band around it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from hirewise.llm.benchmark_search import folded_words
from hirewise.llm.columns import add_columns, texts_of

TRIPLE, WINNOW = 3, 2
#: Words by which an alignment may leave its diagonal, or this share of a long template; least share of a template that must match.
BAND, BAND_SHARE, LEAST_COVERAGE = 6, 0.04, 0.8

#: Common short notices, by SPDX identifier where there is one.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "All-rights-reserved": "All rights reserved.",
}

MATCH = StructType([StructField("license", StringType()), StructField("first_word", IntegerType()),
                    StructField("after_word", IntegerType()), StructField("coverage", DoubleType())])

#: An alignment is one integer: matched words, first column, and this less the column after the last.
FIELD = 21
LAST = (1 << FIELD) - 1


@lru_cache(maxsize=1)
def known_templates() -> tuple[tuple[str, str], ...]:
    """(license, text) of the short notices and of the files in ``license_texts``."""
    texts = sorted(files("hirewise.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return (*NOTICES.items(), *((f.name.rsplit(".", 2)[0], f.read_text("utf-8")) for f in texts))


class LicenseIndex:
    def __init__(self, templates: Iterable[tuple[str, str]]):
        split = [(name, folded_words(text)) for name, text in templates]
        self.word_ids = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in split for w in words))}
        self.templates = [(name, self._ids(words)) for name, words in split]
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(split):
            triples = list(zip(*(words[i:] for i in range(TRIPLE))))
            order = [xxhash.xxh64_intdigest(b" ".join(t)) for t in triples]
            kept = {min(range(i, min(i + WINNOW, len(order))), key=order.__getitem__)
                    for i in range(max(1, len(order) - WINNOW + 1)) if order}
            for i in kept:
                self.places.setdefault(triples[i], []).append((number, i))

    def _ids(self, words: list[bytes]) -> np.ndarray:
        return np.array([self.word_ids.get(w, -1) for w in words], dtype=np.int64)

    def matches(self, text: str) -> list[dict]:
        """Notices in word order; of overlapping ones the one with most matched words less missing ones."""
        words = folded_words(text)
        lines: dict[int, list[int]] = defaultdict(list)
        for at, triple in enumerate(zip(words, words[1:], words[2:])):
            for number, i in self.places.get(triple, ()):
                lines[number].append(at - i)
        ids = self._ids(words) if lines else None
        found = []
        for number, near in lines.items():
            name, template = self.templates[number]
            for matched, first, after in occurrences(template, ids, sorted(near)):
                found.append((2 * matched - len(template), first, after, name, matched / len(template)))
        kept: list[tuple] = []
        for match in sorted(found, key=lambda m: (-m[0], m[1], m[3])):
            if all(match[2] <= k[1] or match[1] >= k[2] for k in kept):
                kept.append(match)
        return [{"license": name, "first_word": first, "after_word": after, "coverage": coverage}
                for _, first, after, name, coverage in sorted(kept, key=lambda m: m[1])]


def occurrences(template: np.ndarray, words: np.ndarray, lines: list[int]) -> Iterator[tuple[int, int, int]]:
    """(matched words, first, after) of each place where ``template`` stands near one of the diagonals ``lines``."""
    band = max(BAND, int(BAND_SHARE * len(template)))
    least, wanted = LEAST_COVERAGE * len(template), np.bincount(template)
    groups, at = [], 0
    while at < len(lines):
        end = bisect_right(lines, lines[at] + band)
        groups.append((at - end, lines[at] - band, lines[end - 1] + band))
        at = end
    rest = words.copy()
    for _, low, high in sorted(groups):  # most fingerprints first
        while True:
            there = rest[max(0, low) : max(0, high + len(template))]
            counts = np.bincount(there[there >= 0], minlength=len(wanted))[: len(wanted)]
            if np.minimum(counts, wanted).sum() < least:
                break  # too few of the template's words, in whatever order
            matched, first, after = align(template, rest, low, high)
            if matched < least:
                break
            yield matched, first, after
            rest[first:after] = -1


def align(template: np.ndarray, words: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Most template words matched in order between two diagonals, and the tightest span of words that they take."""
    width = high - low + 1
    there = np.full(len(template) + width, -1)
    part = words[max(0, low) : max(0, low + len(there))]
    there[max(0, -low) : max(0, -low) + len(part)] = part
    best = np.zeros(len(there) + 1, dtype=np.int64)  # of the words before each column
    for i, wanted in enumerate(template):
        row = best[i + 1 : i + 1 + width]
        hits = np.flatnonzero(there[i : i + width] == wanted)
        if len(hits):
            column = hits + i
            before = best[column]
            start = np.where(before > 0, before >> FIELD, column)
            row[hits] = np.maximum(row[hits], (start + (1 << FIELD) << FIELD) + LAST - (column + 1))
            np.maximum.accumulate(row, out=row)
        else:
            row[-1] = row[-2]
    found = int(row[-1])
    return found >> 2 * FIELD, (found >> FIELD & LAST) + low, LAST - (found & LAST) + low


@lru_cache(maxsize=1)
def _index(templates: tuple[tuple[str, str], ...]) -> LicenseIndex:
    return LicenseIndex(templates)


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, keep_text: bool = True) -> DataFrame:
    """Add ``licenses``: name, word span and matched share of each license or notice in ``text``.

    ``templates`` are pairs of license and text, such as the collected rows of a
    table; a license may have several. Without them :func:`known_templates` are used.
    Words are lower-cased runs of letters and digits. A text that is null, empty
    or without notices gets an empty list, and a template of fewer than three
    words is never found. Each row gives one row; a column called ``licenses`` is
    replaced.
    """
    pairs = known_templates() if templates is None else tuple((name, text) for name, text in templates)

    def start():
        index = _index(pairs)
        kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int32()),
                                   ("after_word", pa.int32()), ("coverage", pa.float64())]))
        return lambda batch: {"licenses": pa.array([index.matches(t) for t in texts_of(batch, "text")], kind)}

    return add_columns(docs, [StructField("licenses", ArrayType(MATCH))], start, () if keep_text else ("text",))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses and notices of every document, with their spans and coverage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs, keep_text=False)
