"""Each read-only report equals its independent SQL statement run by DuckDB."""

import os

import pytest

from hirewise.plans import batches, estimates, quality, reports, reference_sql, trends
from tests.helpers import duckdb_rows, normalize, spark_rows

JOBS = {
    "quarterly_hires": reports.run_quarterly_hires,
    "departments_above_average": reports.run_departments_above_average,
    "employee_preview": reports.run_employee_preview,
    "table_row_counts": reports.run_table_row_counts,
    "hires_enriched": reports.run_hires_enriched,
    "hires_per_department": reports.run_hires_per_department,
    "mean_hires_per_department": reports.run_mean_hires_per_department,
    "hires_by_year": reports.run_hires_by_year,
    "quarterly_hires_all_years": reports.run_quarterly_hires_all_years,
    "departments_above_average_by_year": reports.run_departments_above_average_by_year,
    "hires_rollup": reports.run_hires_rollup,
    "top_jobs_per_department": reports.run_top_jobs_per_department,
    "monthly_hires_by_department": trends.run_monthly_hires_by_department,
    "hires_by_department_job_month": trends.run_hires_by_department_job_month,
    "duplicate_batch_bodies": batches.run_duplicate_batch_bodies,
    "department_hire_share": trends.run_department_hire_share,
    "department_yoy_growth": trends.run_department_yoy_growth,
    "cumulative_hires_by_department": trends.run_cumulative_hires_by_department,
    "department_rank_by_year": trends.run_department_rank_by_year,
    "quarter_over_quarter_change": trends.run_quarter_over_quarter_change,
    "department_hire_forecast": trends.run_department_hire_forecast,
    "departments_without_hires": quality.run_departments_without_hires,
    "jobs_without_hires": quality.run_jobs_without_hires,
    "orphan_hire_references": quality.run_orphan_hire_references,
    "hire_column_profile": quality.run_hire_column_profile,
    "suspected_duplicate_hires": quality.run_suspected_duplicate_hires,
    "result_contract_check": quality.run_result_contract_check,
    "approx_top_jobs": estimates.run_approx_top_jobs,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert normalize(spark_rows(df)) == normalize(expected)
