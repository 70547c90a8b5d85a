"""Data-quality reports over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.functions.calendar import in_year
from hirewise.functions.text import fold_name, is_blank
from hirewise.plans.reports import departments_above_average, quarterly_hires
from hirewise.sources.tables import HiringData


def departments_without_hires(departments: DataFrame, hires: DataFrame, year: int = 2021) -> DataFrame:
    """Departments no hire of the year points at (an anti join on the year's department ids)."""
    used = hires.where(in_year("datetime", year)).select(F.col("department_id").alias("id")).distinct()
    return departments.join(used, "id", "left_anti").select("id", "department")


def jobs_without_hires(jobs: DataFrame, hires: DataFrame, year: int = 2021) -> DataFrame:
    """Jobs no hire of the year points at."""
    used = hires.where(in_year("datetime", year)).select(F.col("job_id").alias("id")).distinct()
    return jobs.join(used, "id", "left_anti").select("id", "job")


def orphan_hire_references(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires whose department_id or job_id is NULL or unknown, grouped by the bad value.

    One pass over the fact: each hire is flagged against both dimensions and
    emits one candidate row per reference column; the bad ones are counted.
    """
    d = departments.select(F.col("id").alias("department_id"), F.lit(True).alias("_known_d"))
    j = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("_known_j"))
    flagged = (
        hires.select("datetime", "department_id", "job_id")
        .join(d, "department_id", "left")
        .join(j, "job_id", "left")
    )
    refs = F.array(
        F.struct(F.lit("department_id").alias("column"), F.col("department_id").alias("value"),
                 F.col("_known_d").isNull().alias("bad")),
        F.struct(F.lit("job_id").alias("column"), F.col("job_id").alias("value"),
                 F.col("_known_j").isNull().alias("bad")),
    )
    return (
        flagged.select("datetime", F.inline(refs))
        .where("bad")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("hires"), F.max("datetime").alias("latest"))
    )


def hire_column_profile(hires: DataFrame) -> DataFrame:
    """Per fact column: row count, NULLs, blank names and exact distinct non-NULL values."""
    cols = ["id", "name", "datetime", "department_id", "job_id"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    aggs.append(F.count_if(F.col("name").isNotNull() & is_blank(F.col("name"))).alias("name__blanks"))
    wide = hires.select(*cols).agg(*aggs)
    stacked = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col("rows").alias("rows"),
            F.col(f"{c}__nulls").alias("nulls"),
            (F.col("name__blanks") if c == "name" else F.lit(0).cast("long")).alias("blanks"),
            F.col(f"{c}__distinct").alias("distinct_values"),
        )
        for c in cols
    ])
    return wide.select(F.inline(stacked))


def suspected_duplicate_hires(hires: DataFrame) -> DataFrame:
    """Groups of two or more hires equal in name, time, department and job (double entries).

    Grouping keys compare NULL department or job ids as equal. Groups are found
    by counting first; the ids of a group are gathered only for groups of two
    or more, with map-side partial collection.
    """
    keys = ["name", "datetime", "department_id", "job_id"]
    rows = hires.where(F.col("name").isNotNull() & F.col("datetime").isNotNull()).select("id", *keys)
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.collect_list("id").alias("ids"))
        .where(F.col("copies") >= 2)
        .select(
            F.array_min("ids").alias("first_id"), *keys, "copies", F.array_sort("ids").alias("ids")
        )
    )


def dimension_name_collisions(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Names distinct as stored that become equal once case, spacing and Unicode form are folded."""
    def collisions(df: DataFrame, table: str, name_col: str) -> DataFrame:
        named = df.where(F.col(name_col).isNotNull()).select("id", F.col(name_col).alias("name"))
        return (
            named.withColumn("normalized", fold_name("name"))
            .groupBy("normalized")
            .agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("members"))
            .where(F.size("members") >= 2)
            .select(
                F.lit(table).alias("table_name"),
                "normalized",
                F.col("members.id").alias("ids"),
                F.col("members.name").alias("names"),
            )
        )

    return collisions(departments, "departments", "department").unionByName(
        collisions(jobs, "jobs", "job")
    )


def result_contract_check(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """Report rows the response format would refuse because a name is NULL."""
    q = (
        quarterly_hires(hires, departments, jobs, year)
        .where(F.col("department").isNull() | F.col("job").isNull())
        .select(
            F.lit("quarterly_hires").alias("report"),
            "department",
            "job",
            F.when(F.col("department").isNull(), "department").otherwise("job").alias("column"),
        )
    )
    a = (
        departments_above_average(hires, departments, year)
        .where(F.col("department").isNull())
        .select(
            F.lit("departments_above_average").alias("report"),
            "department",
            F.lit(None).cast("string").alias("job"),
            F.lit("department").alias("column"),
        )
    )
    return q.unionByName(a)


# -- entry points over a data folder -------------------------------------------------


def run_departments_without_hires(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return departments_without_hires(t.departments, t.hires, year)


def run_jobs_without_hires(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return jobs_without_hires(t.jobs, t.hires, year)


def run_orphan_hire_references(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return orphan_hire_references(t.hires, t.departments, t.jobs)


def run_hire_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return hire_column_profile(HiringData(spark, root).hires)


def run_suspected_duplicate_hires(spark: SparkSession, root: str) -> DataFrame:
    return suspected_duplicate_hires(HiringData(spark, root).hires)


def run_dimension_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return dimension_name_collisions(t.departments, t.jobs)


def run_result_contract_check(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return result_contract_check(t.hires, t.departments, t.jobs, year)
