"""Registering the stored tables in Spark's catalog with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.sources.tables import STORED_TABLES, table_path


def ddl_type(data_type) -> str:
    return data_type.simpleString().upper()


def create_hiring_tables(spark: SparkSession, warehouse: str, database: str = "hiring") -> DataFrame:
    """Create departments, jobs and hired_employees in ``database`` where absent.

    Each table is a Parquet table over ``<warehouse>/<name>.parquet``; an
    existing table, or existing files at that location, keep their rows.
    Returns one row per column with the table's row count afterwards.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    meta = []
    counts = None
    for name, spec in STORED_TABLES.items():
        cols = ", ".join(f"`{f.name}` {ddl_type(f.dataType)}" for f in spec.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet "
            f"LOCATION '{table_path(warehouse, name)}'"
        )
        table = spark.table(f"`{database}`.`{name}`")
        for pos, f in enumerate(table.schema.fields, start=1):
            meta.append((name, pos, f.name, ddl_type(f.dataType)))
        c = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    described = spark.createDataFrame(meta, "table_name string, position int, column_name string, data_type string")
    return described.join(counts, "table_name", "inner").select(
        "table_name", "position", "column_name", "data_type", "rows"
    )
