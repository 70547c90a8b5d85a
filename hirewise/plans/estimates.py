"""Sketch-based estimates: distinct names, batch size percentiles and most hired jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewise.functions.calendar import in_year
from hirewise.plans.reports import joined_hires
from hirewise.sources.tables import HiringData


def approx_distinct_names_by_department(hires: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact hires and a HyperLogLog++ estimate of distinct non-NULL names per department_id.

    The sketch merges map-side, so a hot department costs no more than a cold one.
    """
    return hires.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("hires"),
        F.approx_count_distinct("name", rsd=relative_sd).cast("double").alias("distinct_names"),
    )


def approx_top_jobs(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The k most hired jobs of the year among hires with both keys matched.

    Counting per job is a partial (map-side combined) aggregate whose size is the
    number of jobs, so the counts are exact at no extra cost over a sketch.
    """
    year_hires = hires.where(in_year("datetime", year)).select("datetime", "department_id", "job_id")
    counts = (
        joined_hires(year_hires, departments, jobs)
        .groupBy("job_id", "job")
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    w = Window.orderBy(F.desc("hires"), "job_id")
    return (
        counts.orderBy(F.desc("hires"), "job_id")
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "job", "hires")
    )


def run_approx_distinct_names_by_department(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_names_by_department(HiringData(spark, root).hires)


def run_approx_top_jobs(spark: SparkSession, root: str, year: int = 2021, k: int = 10) -> DataFrame:
    t = HiringData(spark, root)
    return approx_top_jobs(t.hires, t.departments, t.jobs, year, k)
