"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint of 64 bits is cut into four segments of 16. If two fingerprints
differ in at most four bits, then either a segment is equal and another differs
in at most one bit, or each segment differs in exactly one. Both cases give
keys: an equal part as it is, a part with a wrong bit as the index of a nearby
codeword. Fingerprints that share a key are compared bit by bit, and the links
that hold are joined into components. Equal fingerprints are one node, so
copies never meet as pairs.
"""

from __future__ import annotations

from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from hirewise.llm.columns import add_columns, texts_of
from hirewise.llm.components import checkpointed, connected_components
from hirewise.llm.golay import codewords_near
from hirewise.operators.lineage import cut_lineage

SHINGLE_WORDS, SEED = 4, 42
#: The most bits in which two linked fingerprints differ; the keys below find no farther pairs.
MAX_BITS = 4

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: each bit as in most of their hashes; 0 without words."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - words_each + 1)
    shingles = zip(*(words[i : i + n] for i in range(words_each))) if len(words) >= words_each else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].astype(">u8").view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def add_fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS, keep_text: bool = True) -> DataFrame:
    """Add the ``fingerprint`` of each ``text`` as a 64-bit integer; null counts as empty."""
    def start():
        return lambda batch: {"fingerprint": pa.array(
            [fingerprint(t, words_each) for t in texts_of(batch, "text")], pa.int64())}

    return add_columns(docs, [StructField("fingerprint", LongType())], start, () if keep_text else ("text",))


def keys(prints: np.ndarray, nearby: bool) -> np.ndarray:
    """Join keys of fingerprints, one row each: 16 with the nearest codewords only, else 96."""
    bits = prints.view(np.uint64)
    segments = [(bits >> np.uint64(16 * i)) & np.uint64(0xFFFF) for i in range(4)]
    codes = [codewords_near(s)[:, : 6 if nearby else 1].astype(np.uint64) for s in segments]
    parts = [(segments[i], codes[j]) for i, j in permutations(range(4), 2)]
    for a in range(2):  # one wrong bit in each segment: of two halves one is right
        for b in range(2):
            halves = [(s >> np.uint64(8 * h)) & np.uint64(0xFF) for s, h in ((segments[1], a), (segments[2], b))]
            parts.append((halves[0] << np.uint64(8) | halves[1], codes[0]))
    return np.concatenate([
        np.uint64(kind << 28) | exact[:, None] << np.uint64(12) | code for kind, (exact, code) in enumerate(parts)
    ], axis=1).view(np.int64)


def _keyed(nodes: DataFrame, nearby: bool, name: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                prints = batch.column(0).slice(at, 4096).to_numpy()
                found = np.sort(keys(prints, nearby), axis=1)
                new = np.ones(found.shape, dtype=bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new]), pa.array(np.repeat(prints, new.sum(axis=1)))], ["key", name])

    return nodes.select("fingerprint").mapInArrow(run, f"key long, {name} long")


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, other) between the distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find fingerprints that differ in at most {MAX_BITS} bits")
    # Spark takes the keys for no larger than the fingerprints and would broadcast them; there are up to 96 for each.
    return _keyed(nodes, False, "node").join(_keyed(nodes, True, "other").hint("merge"), "key").where(
        (F.col("node") < F.col("other"))
        & (F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits)
    ).select("node", "other")


def near_duplicate_components(
    docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row for each row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that can be reached over links, the
    document's own included; it is null only where no linked row has a doc_id.
    Texts without words have fingerprint zero and link like any other.
    """
    prints = checkpointed(add_fingerprints(docs.select("doc_id", "text"), words_each, keep_text=False))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    # These tables grow with the documents, so they are merged; a broadcast would pass them through the driver.
    grouped = cut_lineage(nodes.join(roots.hint("merge"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(ids.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component exactly one row, one with the least doc_id.

    A row without a doc_id stays only where its component has none. Rows are
    told apart by a number of their own, which is written with them so that it
    cannot change between reads.
    """
    numbered = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = near_duplicate_components(numbered.select(place.alias("doc_id"), "text")).where(
        F.col("doc_id._row") == F.col("component_id._row")).select("doc_id._row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def run_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_components(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
