"""Time-series views of hiring per department: shares, growth, running totals, ranks, trend.

Each report aggregates the fact down to one row per department and period
before any window runs, so windows see at most a few hundred rows per
department however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewise.functions.calendar import in_range, in_year, quarter_index
from hirewise.operators.scalars import attach_group_stat
from hirewise.plans.reports import joined_hires
from hirewise.sources.tables import HiringData


def _known_dated(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Dated hires whose department_id matches a department (semi join keeps the fact's width small)."""
    ids = departments.select(F.col("id").alias("department_id"))
    return hires.where(F.col("datetime").isNotNull()).select("datetime", "department_id").join(
        ids, "department_id", "left_semi"
    )


def monthly_hires_by_department(hires: DataFrame) -> DataFrame:
    """Hires per (year, month, department_id) over dated rows; NULL and unknown ids stay groups."""
    return (
        hires.where(F.col("datetime").isNotNull())
        .groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"), "department_id")
        .agg(F.count(F.lit(1)).alias("hires"))
    )


def hires_by_department_job_month(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Joined hires per year, month, department name and job name; a NULL name is its own group.

    Hires are counted by reference first, so the joins see one row per month and pair.
    """
    counts = (
        hires.where(F.col("datetime").isNotNull())
        .groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"), "department_id", "job_id")
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    return joined_hires(counts, departments, jobs).groupBy("year", "month", "department", "job").agg(
        F.sum("hires").alias("hires"))


def department_hire_share(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Each department's hires in the year and their share of all the year's hires."""
    counts = (
        hires.where(in_year("datetime", year))
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    counts = attach_group_stat(counts, [], F.sum("hired").alias("_total"))
    d = departments.select(F.col("id").alias("department_id"), "department")
    return counts.join(d, "department_id", "inner").select(
        F.col("department_id").alias("id"),
        "department",
        "hired",
        (F.col("hired") / F.col("_total")).cast("double").alias("share"),
    )


def department_yoy_growth(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department and year against the calendar year before (0 when none)."""
    yearly = (
        _known_dated(hires, departments)
        .groupBy(F.col("department_id").alias("id"), F.year("datetime").alias("year"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    w = Window.partitionBy("id").orderBy("year")
    prev = (
        F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("hires").over(w))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return yearly.withColumn("prev_hires", prev).select(
        "id",
        "year",
        "hires",
        "prev_hires",
        F.when(F.col("prev_hires") == 0, F.lit(None))
        .otherwise((F.col("hires") - F.col("prev_hires")) / F.col("prev_hires"))
        .cast("double")
        .alias("growth"),
    )


def cumulative_hires_by_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly hires per department with the running total since its first hire."""
    monthly = (
        _known_dated(hires, departments)
        .groupBy("department_id", F.year("datetime").alias("year"), F.month("datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    w = Window.partitionBy("department_id").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative", F.sum("hires").over(w).cast("long"))


def department_rank_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Dense rank of each department's hires within each year, highest first."""
    yearly = (
        _known_dated(hires, departments)
        .groupBy(F.year("datetime").alias("year"), F.col("department_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("hires"))
    d = departments.select("id", "department")
    return yearly.join(d, "id", "inner").select(
        "year", "id", "department", "hires", F.dense_rank().over(w).cast("int").alias("rank")
    )


def quarter_over_quarter_change(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department's quarterly hires against the calendar quarter just before."""
    quarterly = (
        _known_dated(hires, departments)
        .groupBy(
            F.col("department_id").alias("id"),
            F.year("datetime").alias("year"),
            F.quarter("datetime").alias("quarter"),
        )
        .agg(F.count(F.lit(1)).alias("hires"))
        .withColumn("_q", quarter_index(F.col("year"), F.col("quarter")))
    )
    w = Window.partitionBy("id").orderBy("_q")
    prev = F.when(F.lag("_q").over(w) == F.col("_q") - 1, F.lag("hires").over(w)).otherwise(0).cast("long")
    return quarterly.withColumn("prev_hires", prev).select(
        "id", "year", "quarter", "hires", "prev_hires", (F.col("hires") - F.col("prev_hires")).alias("change")
    )


def department_hire_forecast(
    hires: DataFrame,
    departments: DataFrame,
    first_year: int = 2018,
    quarters: int = 24,
    min_active_quarters: int = 4,
) -> DataFrame:
    """Least-squares line through each department's quarterly hires, forecast one quarter ahead.

    Quarters without hires are zeros of the fit. They add nothing to the sums
    of y and t*y, so only the quarters with hires are aggregated and the
    closed-form slope and intercept use the fixed sums of t and t^2.
    """
    last_year = first_year + (quarters + 3) // 4
    n = float(quarters)
    sum_t = quarters * (quarters - 1) / 2.0
    sum_tt = (quarters - 1) * quarters * (2 * quarters - 1) / 6.0
    per_quarter = (
        _known_dated(hires.where(in_range("datetime", f"{first_year}-01-01 00:00:00",
                                          f"{last_year}-01-01 00:00:00")), departments)
        .withColumn("t", quarter_index(F.year("datetime"), F.quarter("datetime")) - first_year * 4)
        .where(F.col("t") < quarters)
        .groupBy("department_id", "t")
        .agg(F.count(F.lit(1)).alias("y"))
    )
    sums = (
        per_quarter.groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.sum("y").cast("double").alias("sy"),
            F.sum(F.col("t") * F.col("y")).cast("double").alias("sty"),
        )
        .where(F.col("active") >= min_active_quarters)
    )
    slope = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(n * sum_tt - sum_t * sum_t)
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.lit(sum_t)) / F.lit(n)
    )
    d = departments.select(F.col("id").alias("department_id"), "department")
    return fitted.join(d, "department_id", "inner").select(
        F.col("department_id").alias("id"),
        "department",
        "intercept",
        "slope",
        (F.col("intercept") + F.lit(n) * F.col("slope")).alias("forecast"),
    )


# -- entry points over a data folder -------------------------------------------------


def run_monthly_hires_by_department(spark: SparkSession, root: str) -> DataFrame:
    return monthly_hires_by_department(HiringData(spark, root).hires)


def run_hires_by_department_job_month(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return hires_by_department_job_month(t.hires, t.departments, t.jobs)


def run_department_hire_share(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return department_hire_share(t.hires, t.departments, year)


def run_department_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return department_yoy_growth(t.hires, t.departments)


def run_cumulative_hires_by_department(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return cumulative_hires_by_department(t.hires, t.departments)


def run_department_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return department_rank_by_year(t.hires, t.departments)


def run_quarter_over_quarter_change(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return quarter_over_quarter_change(t.hires, t.departments)


def run_department_hire_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return department_hire_forecast(t.hires, t.departments)
