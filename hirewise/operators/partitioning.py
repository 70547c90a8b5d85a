"""Keeping CPU-heavy per-row parsing spread over all task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups or joins at a time, about 100 MB of keys.
ROWS_EACH = 1_000_000


def parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the task slots when the input has fewer partitions than slots.

    A large input already arrives in many file splits and is left as it is;
    a small one (a single file or row group) would otherwise be parsed by a
    single task. Give it a table as read: for a joined or aggregated one,
    counting the partitions would run the joins.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def by_key(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition on ``cols`` with an explicit partition count.

    Adaptive execution keeps an explicit count, so parsing that follows is not
    folded into one task for a small input; a later aggregation on the same
    keys reuses this partitioning without another exchange.
    """
    return df.repartition(parallelism(df), *cols)


def by_size(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Hash-partition ``df``, which has about ``rows`` rows, so that a task's share does not grow with the table."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, -(-rows // ROWS_EACH)), *cols)
