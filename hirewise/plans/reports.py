"""The hiring reports: quarterly hires, departments above the mean, and load checks.

Every function here takes DataFrames and returns a lazy DataFrame. Dimension
tables are small and fixed in size, so joins against them are left for Spark
to broadcast; the fact table is scanned once per report with the year bounds
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewise.functions.calendar import in_year, quarter_counts
from hirewise.operators.scalars import attach_group_stat
from hirewise.sources.tables import HiringData, hires_in_year


def joined_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires whose department and job both match a dimension row (inner star join)."""
    d = departments.select(F.col("id").alias("department_id"), "department")
    j = jobs.select(F.col("id").alias("job_id"), "job")
    return hires.join(d, "department_id", "inner").join(j, "job_id", "inner")


def quarterly_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """Hires of one year per (department name, job name), split into quarters Q1..Q4.

    Only pairs with at least one hire appear. Names group exactly as stored, a
    NULL name being its own group. Ordered by department then job, NULL first.
    """
    year_hires = hires.where(in_year("datetime", year)).select("datetime", "department_id", "job_id")
    return (
        joined_hires(year_hires, departments, jobs)
        .groupBy("department", "job")
        .agg(*quarter_counts("datetime"))
        .orderBy(F.asc_nulls_first("department"), F.asc_nulls_first("job"))
    )


def quarterly_hires_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report for every year at once, keyed by (year, department, job)."""
    dated = hires.where(F.col("datetime").isNotNull()).select("datetime", "department_id", "job_id")
    return (
        joined_hires(dated, departments, jobs)
        .groupBy(F.year("datetime").alias("year"), "department", "job")
        .agg(*quarter_counts("datetime"))
        .orderBy("year", F.asc_nulls_first("department"), F.asc_nulls_first("job"))
    )


def hires_per_department(hires: DataFrame, year: int = 2021) -> DataFrame:
    """Hires of one year per department_id; NULL and unknown ids are groups too."""
    return (
        hires.where(in_year("datetime", year))
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("hired"))
    )


def mean_hires_per_department(hires: DataFrame, year: int = 2021) -> DataFrame:
    """Number of department groups, the year's hires, and their mean (the report threshold)."""
    return hires_per_department(hires, year).agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("hired"), F.lit(0)).cast("long").alias("hires"),
        (F.sum("hired") / F.count(F.lit(1))).cast("double").alias("mean"),
    )


def _above_mean(counts: DataFrame, departments: DataFrame, partition: list[str]) -> DataFrame:
    # The mean is taken over the aggregated counts and joined back as a broadcast
    # scalar (one row per year at most); the counts' shuffle is reused for both sides.
    scored = attach_group_stat(counts, partition, F.avg("hired").alias("mean"))
    d = departments.select(F.col("id").alias("_dim_id"), "department")
    # A null-safe key match (dimension ids are never NULL) infers no extra filter
    # on one branch of the counts, so both branches share one shuffle of the fact.
    above = scored.where(F.col("hired") > F.col("mean"))
    return above.join(d, above["department_id"].eqNullSafe(d["_dim_id"]), "inner").drop("_dim_id")


def departments_above_average(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Departments whose hires in the year exceed the mean over the year's department groups.

    The mean is taken over department_id groups before the join, so the NULL
    group and unknown ids count towards it without being returned. Largest first,
    ties by id.
    """
    counts = hires_per_department(hires, year)
    return (
        _above_mean(counts, departments, [])
        .select(F.col("department_id").alias("id"), "department", "hired")
        .orderBy(F.desc("hired"), "id")
    )


def departments_above_average_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-average report for every year, each year against its own mean."""
    counts = (
        hires.where(F.col("datetime").isNotNull())
        .groupBy(F.year("datetime").alias("year"), "department_id")
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    return (
        _above_mean(counts, departments, ["year"])
        .select("year", F.col("department_id").alias("id"), "department", "hired")
        .orderBy("year", F.desc("hired"), "id")
    )


def employee_preview(hires: DataFrame, departments: DataFrame, jobs: DataFrame, n: int = 5) -> DataFrame:
    """The n joined hires with the smallest ids, to eyeball that a load joined up."""
    return (
        joined_hires(hires.select("id", "name", "department_id", "job_id"), departments, jobs)
        .select("id", "name", "department", "job")
        .orderBy("id")
        .limit(n)
    )


def hires_enriched(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire with both keys matched, carrying the department and job names."""
    return joined_hires(hires, departments, jobs).select(
        "id", "name", "datetime", "department_id", "department", "job_id", "job"
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, NULLs and repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hires_by_year(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per calendar year (NULL year for undated rows) and how many reach both dimensions."""
    d = departments.select(F.col("id").alias("department_id"), F.lit(True).alias("_d"))
    j = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("_j"))
    flagged = (
        hires.select("datetime", "department_id", "job_id")
        .join(d, "department_id", "left")
        .join(j, "job_id", "left")
    )
    return flagged.groupBy(F.year("datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("hires"),
        F.count_if(F.col("_d") & F.col("_j")).alias("joined"),
    )


def hires_rollup(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """One year's joined hires counted at four levels of a rollup.

    Levels: department_job_quarter, department_quarter, quarter and total.
    ``grouping_id`` tells a NULL name apart from a rolled-up column.
    """
    year_hires = hires.where(in_year("datetime", year)).select("datetime", "department_id", "job_id")
    base = joined_hires(year_hires, departments, jobs).select(
        "department", "job", F.quarter("datetime").alias("quarter")
    )
    # rollup(quarter, department, job) yields exactly the four levels wanted:
    # (quarter, department, job), (quarter, department), (quarter) and ().
    grouped = base.rollup("quarter", "department", "job").agg(
        F.count(F.lit(1)).alias("hires"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "department_job_quarter")
        .when(F.col("gid") == 1, "department_quarter")
        .when(F.col("gid") == 3, "quarter")
        .otherwise("total")
    )
    return grouped.select(level.alias("level"), "department", "job", F.col("quarter").cast("int"), "hires")


def top_jobs_per_department(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021, k: int = 3
) -> DataFrame:
    """The k most hired jobs of each department in the year, ties by job id.

    Hires are counted per (department id, job id) before ranking, so each
    window partition holds at most one row per job however hot the department.
    """
    year_hires = hires.where(in_year("datetime", year)).select("datetime", "department_id", "job_id")
    counts = (
        joined_hires(year_hires, departments, jobs)
        .groupBy("department_id", "job_id")
        .agg(F.first("department").alias("department"), F.first("job").alias("job"),
             F.count(F.lit(1)).alias("hires"))
    )
    w = Window.partitionBy("department_id").orderBy(F.desc("hires"), "job_id")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("department_id", "department", "rank", "job_id", "job", "hires")
    )


# -- entry points over a data folder -------------------------------------------------


def run_quarterly_hires(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return quarterly_hires(hires_in_year(spark, root, year), t.departments, t.jobs, year)


def run_quarterly_hires_all_years(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return quarterly_hires_all_years(t.hires, t.departments, t.jobs)


def run_departments_above_average(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return departments_above_average(hires_in_year(spark, root, year), t.departments, year)


def run_departments_above_average_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return departments_above_average_by_year(t.hires, t.departments)


def run_hires_per_department(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    return hires_per_department(HiringData(spark, root).hires, year)


def run_mean_hires_per_department(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    return mean_hires_per_department(HiringData(spark, root).hires, year)


def run_employee_preview(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return employee_preview(t.hires, t.departments, t.jobs)


def run_hires_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return hires_enriched(t.hires, t.departments, t.jobs)


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return table_row_counts({"departments": t.departments, "jobs": t.jobs, "hired_employees": t.hires})


def run_hires_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return hires_by_year(t.hires, t.departments, t.jobs)


def run_hires_rollup(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return hires_rollup(t.hires, t.departments, t.jobs, year)


def run_top_jobs_per_department(spark: SparkSession, root: str, year: int = 2021, k: int = 3) -> DataFrame:
    t = HiringData(spark, root)
    return top_jobs_per_department(t.hires, t.departments, t.jobs, year, k)
