"""Nearest vectors by inner product, exact.

Rows are dealt into blocks of bounded size by their id, and queries into
chunks. Each pair of block and chunk is one task that takes the products of all
its queries and rows and keeps the best of each query; the best of all blocks
are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS, CHUNK_QUERIES = 8192, 4096
NEAREST, ONE_IN = 20, 20


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, product) of the ``k`` best rows for each query, as indexes."""
    products = queries @ rows.T
    products[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        # Rounding may differ by place in the matrix, so rows that nearly tie are ranked anew below.
        least = np.partition(products, len(ids) - k, axis=1)[:, len(ids) - k]
        rounding = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
        products[products < (least - rounding)[:, None]] = -np.inf
    query, row = np.nonzero(products > -np.inf)
    exact = (queries[query] * rows[row]).sum(axis=1)
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return query[best], row[best], exact[best]


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = NEAREST, block_rows: int = BLOCK_ROWS,
    chunk_queries: int = CHUNK_QUERIES,
) -> DataFrame:
    """The ``k`` rows of largest inner product for each query row of ``vectors`` (vec_id, embedding).

    Returns (query_id, rank, vec_id, score), ranked from 1, ties to the smaller
    vec_id; a row never finds its own vec_id. Rows without a vec_id, and vectors
    that are null, zero or hold a null or non-finite value take no part. Vectors of
    different lengths aren't compared. A query has fewer than ``k`` rows only if there
    are no more. Of several queries with one vec_id the least vector asks.
    """
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    count, asking = good.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = max(1, math.ceil(count / block_rows)), max(1, math.ceil(asking / chunk_queries))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    size = F.size("embedding").alias("size")
    rows = good.select("vec_id", "embedding", size, dealt(blocks).alias("block"), each(chunks).alias("chunk"))
    queries = good.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(
        "vec_id", "embedding", size, dealt(chunks).alias("chunk"), each(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            ids, points = left["vec_id"].to_numpy(), _matrix(left["embedding"])
            asked, wanted = right["vec_id"].to_numpy(), _matrix(right["embedding"])
            for at in range(0, len(asked), 256):
                part = asked[at : at + 256]
                query, row, score = nearest(ids, points, part, wanted[at : at + 256], k)
                out.append((part[query], ids[row], score))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = rows.groupBy("size", "block", "chunk").cogroup(queries.groupBy("size", "block", "chunk")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % ONE_IN == 0)
