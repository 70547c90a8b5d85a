"""Jobs that replace stored rows: merging corrected files, and publishing a cleaned star schema.

Both write new versions of whole tables and make them current at once (see
:mod:`hirewise.sources.storage`). A stopped run leaves the earlier tables, and
running it again completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.functions.text import fold_name
from hirewise.operators.lineage import cut_lineage
from hirewise.plans.loads import scan_files
from hirewise.sources.storage import new_release, publish
from hirewise.sources.tables import STORED_TABLES, current_path, is_by_year, read_table, write_table

HIRE_COLUMNS = STORED_TABLES["hired_employees"].columns


def last_sent_rows(requests: DataFrame, landing_files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the last row sent for each id, rows without an id) of all requested employee files.

    Rows follow their file's latest request, ties by request_id, then their line.
    """
    wanted = requests.where(F.col("table_name") == "hired_employees").join(
        landing_files.select("file_name").distinct(), "file_name", "left_semi")
    latest = wanted.groupBy("file_name").agg(F.max(F.struct("requested_at", "request_id")).alias("request"))
    rows = cut_lineage(scan_files(lines, wanted, "hired_employees").join(latest, "file_name"))
    last = rows.where("id IS NOT NULL").groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max_by(F.struct(*HIRE_COLUMNS[1:]), F.struct("request", "line_no")).alias("row"))
    columns = [F.col(f.name).cast(f.dataType) for f in STORED_TABLES["hired_employees"].schema.fields]
    return last.select("id", "row.*").select(*columns), rows.where("id IS NULL").select("file_name", "line_no", "line")


def merge_employee_files(
    spark: SparkSession, warehouse: str, requests: DataFrame, landing_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replace stored hires by the rows sent last under their ids, and add those with new ids.

    No file is rejected. Rows without an id go to ``quarantined_hires`` in the
    same release. Returns the merged table with ``change``: 'updated', 'inserted'
    or 'kept'.
    """
    old = current_path(spark, warehouse, "hired_employees")
    stored = read_table(spark, warehouse, "hired_employees")
    sent, without_id = last_sent_rows(requests, landing_files, lines)
    sent = cut_lineage(sent)  # its size is known then, so few sent rows go to the stored ones, which stay in place
    held = cut_lineage(stored.select("id").join(sent.select("id"), "id")).withColumn("held", F.lit(True))
    change = F.when(F.col("held"), "updated").otherwise("inserted")
    merged = stored.join(sent.select("id"), "id", "left_anti").withColumn("change", F.lit("kept")).unionByName(
        sent.join(held, "id", "left").select(*HIRE_COLUMNS, change.alias("change")))
    release = new_release(spark, warehouse)
    write_table(merged, f"{release}/hired_employees.parquet", is_by_year(spark, old))
    write_table(without_id, f"{release}/quarantined_hires.parquet", by_year=False)
    publish(spark, release)
    return spark.read.parquet(f"{release}/hired_employees.parquet").select(*HIRE_COLUMNS, "change")


def kept_ids(dimension: DataFrame, name: str) -> DataFrame:
    """(id, kept): the least id among rows whose names are alike once case, spacing and Unicode form are folded.

    A NULL name is like no other. Dimension tables are small and fixed in size.
    """
    folded = dimension.select("id", fold_name(name).alias("folded"))
    least = folded.where("folded IS NOT NULL").groupBy("folded").agg(F.min("id").alias("least"))
    return folded.join(least, "folded", "left").select("id", F.coalesce("least", "id").alias("kept"))


def judged_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire under its merged department and job, with the first ``reason`` to leave it out, or NULL.

    Reasons: 'no_datetime', 'no_department', 'no_job' (NULL or unknown), and
    'double_entry' for a named hire that repeats another one with a smaller id.
    """
    d = kept_ids(departments, "department").toDF("department_id", "kept_department")
    j = kept_ids(jobs, "job").toDF("job_id", "kept_job")
    merged = hires.join(d, "department_id", "left").join(j, "job_id", "left").select(
        "id", "name", "datetime", F.coalesce("kept_department", "department_id").alias("department_id"),
        F.coalesce("kept_job", "job_id").alias("job_id"),
        F.when(F.col("datetime").isNull(), "no_datetime").when(F.col("kept_department").isNull(), "no_department")
        .when(F.col("kept_job").isNull(), "no_job").alias("reason"))
    # Only the first entries are joined back, by id, so that a much repeated hire crowds no task.
    first = merged.where("reason IS NULL AND name IS NOT NULL").groupBy("name", "datetime", "department_id", "job_id").agg(
        F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    double = F.col("name").isNotNull() & F.col("first").isNull()
    return merged.join(first, "id", "left").select(
        *HIRE_COLUMNS, F.coalesce("reason", F.when(double, "double_entry")).alias("reason"))


def publish_clean_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write cleaned tables from the warehouse ``source`` to ``target``, all visible at once.

    ``target`` receives departments and jobs without the rows merged into others,
    the clean hires, and ``quarantined_hires`` with their reasons. ``source``
    stays as it is. Returns every hire with its reason.
    """
    departments, jobs, hires = (read_table(spark, source, t) for t in STORED_TABLES)
    judged = cut_lineage(judged_hires(hires, departments, jobs))
    release = new_release(spark, target)
    tables = {
        "departments": departments.join(kept_ids(departments, "department").where("id = kept"), "id", "left_semi"),
        "jobs": jobs.join(kept_ids(jobs, "job").where("id = kept"), "id", "left_semi"),
        "hired_employees": judged.where("reason IS NULL").drop("reason"),
        "quarantined_hires": judged.where("reason IS NOT NULL"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{release}/{name}.parquet")
    publish(spark, release)
    return judged
