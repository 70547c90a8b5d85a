"""Cutting lineage in iterative jobs with reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, as the cluster configures it.

    ``spark.checkpoint.dir`` is used when set. Where it is unset, a folder
    under ``spark.sql.warehouse.dir`` (the shared warehouse location) is used,
    never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame, by: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    The plan runs once (a reliable ``checkpoint()`` runs it twice: once to
    count, once to write), and what comes back is a plain scan, so later
    plans stay short and a lost executor re-reads the files instead of
    recomputing the lineage. ``by`` names a column of few values that gets one
    folder for each, so that a filter on it reads only those rows.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def pin_utc(spark: SparkSession) -> None:
    """Read wall-clock input times as UTC, whatever zone the session was started with."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")

