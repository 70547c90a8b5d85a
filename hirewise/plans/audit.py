"""Accounting for every row of the landing files once they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.ledger import AppendLedger
from hirewise.operators.lineage import cut_lineage
from hirewise.plans.loads import KNOWN_TABLES, LandingRows
from hirewise.sources.tables import STORED_TABLES, read_table


def audit_csv_loads(
    spark: SparkSession, warehouse: str, requests: DataFrame, landing_files: DataFrame, lines: DataFrame,
    landing: LandingRows | None = None,
) -> DataFrame:
    """What became of each non-blank line of the requested files: file_name, table_name, line_no, id, status, differs.

    ``status`` is 'loaded' for all lines of a file that a request loaded. A line
    of another file has 'no_id', or 'missing' when the table lacks its id, 'same'
    when the row stored under it has equal values, or else 'different', with the
    unequal columns in ``differs``. Text compares exactly, and NULL equals NULL.
    ``landing`` holds the rows that the loads parsed, to be used again here.
    """
    landing = landing or LandingRows(lines)
    out = None
    for table in KNOWN_TABLES:
        fields = STORED_TABLES[table].schema.fields[1:]
        wanted = requests.where(F.col("table_name") == table).join(landing_files.select("file_name"), "file_name", "left_semi")
        done = AppendLedger(spark, warehouse, f"csv_{table}").decisions()
        loaded = wanted.limit(0) if done is None else done.where("status = 'loaded'")
        files = cut_lineage(wanted.select("file_name").distinct().join(
            loaded.select("file_name", F.lit("loaded").alias("status")).distinct(), "file_name", "left"))
        rows = landing.parsed(wanted, table).join(files, "file_name").select(
            "file_name", "table_name", "line_no", "id",
            F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]).alias("sent"),
            F.coalesce("status", F.when(F.col("id").isNull(), "no_id")).alias("status"))
        # Only lines still open are compared; their ids go to the stored rows, which stay in place.
        still_open = rows.where("status IS NULL").drop("status")
        ids = cut_lineage(still_open.select(F.col("id").cast("long").alias("id")).distinct())
        held = read_table(spark, warehouse, table).join(ids, "id").select("id", F.struct(*[f.name for f in fields]).alias("held"))
        differs = F.array_compact(F.array(*[
            F.when(~F.col(f"sent.{f.name}").eqNullSafe(F.col(f"held.{f.name}")), f.name) for f in fields]))
        compared = still_open.join(held, "id", "left").withColumn("differs", F.when(F.col("held").isNotNull(), differs))
        status = F.when(F.col("held").isNull(), "missing").when(F.size("differs") == 0, "same").otherwise("different")
        part = compared.select("file_name", "table_name", "line_no", F.col("id").cast("int").alias("id"), status.alias("status"),
                               F.when(F.size("differs") > 0, F.col("differs")).alias("differs"))
        part = part.unionByName(rows.where("status IS NOT NULL").drop("sent"), allowMissingColumns=True)
        out = part if out is None else out.unionByName(part)
    return out
