"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewise.operators.lineage import cut_lineage, ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the least neighbour of ``node``."""
    # Merged, not broadcast: a broadcast is built in the driver, and every round would add its own.
    return links.join(links.groupBy("node").agg(F.min("other").alias("least")).hint("merge"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (node, other); root is the component's least node.

    Links are rewired in turn to the least neighbour among all and among the
    smaller neighbours, until every node hangs on its root. The number of turns
    grows with the logarithm of the longest chain. Rows with a null are ignored.
    The links are written after each half turn, so that no plan holds more than
    one join, however many turns there are.
    """
    stars = cut_lineage(links.dropna().where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = cut_lineage(_with_least(both).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        ends = F.when(F.col("other") == F.col("least"), F.array("node")).otherwise(F.array("node", "other"))
        stars = cut_lineage(
            _with_least(larger).select(F.explode(ends).alias("node"), F.col("least").alias("other")).distinct())
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return stars.select("node", F.col("other").alias("root")).unionByName(roots)
