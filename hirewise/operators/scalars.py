"""Attach a per-group aggregate back onto grouped rows without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_stat(df: DataFrame, by: list[str], *stats: Column) -> DataFrame:
    """Add aggregate ``stats`` of ``df`` over the ``by`` groups to each of its rows.

    The aggregate holds one row per group (one row when ``by`` is empty); ``by``
    must be a low-cardinality key such as a calendar year, so the aggregate is
    broadcast. A window over an empty partition spec would instead pull every
    row into a single task.
    """
    if by:
        agg = df.groupBy(*by).agg(*stats)
        return df.join(F.broadcast(agg), by, "inner")
    agg = df.agg(*stats).withColumn("_scalar_key", F.lit(0))
    return df.withColumn("_scalar_key", F.lit(0)).join(F.broadcast(agg), "_scalar_key", "inner").drop(
        "_scalar_key"
    )
