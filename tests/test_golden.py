"""A 21-hire fixture on which every misreading of the above-average mean gives a wrong answer."""

import datetime as dt

import pytest

from hirewise.plans import quality, reports


@pytest.fixture
def golden(spark):
    departments = spark.createDataFrame(
        [(1, "alpha"), (2, "Beta"), (3, "Gamma"), (4, "Idle"), (5, "Vacant")], "id long, department string"
    )
    jobs = spark.createDataFrame([(1, "Analyst"), (2, "Builder"), (3, "Unused")], "id long, job string")

    def t(s):
        return dt.datetime.fromisoformat(s) if s else None

    # Made-up hires for the test.
    rows = [
        (1, "Ana", "2021-01-01 00:00:00", 1, 1), (2, "Bo", "2021-03-31 23:59:59", 1, 1),
        (3, "Cy", "2021-04-01 00:00:00", 1, 1), (4, "Di", "2021-12-31 23:59:59", 1, 2),
        (5, None, "2021-07-01 00:00:00", 1, 2), (6, "Ed", "2021-06-30 23:59:59", 2, 1),
        (7, "Fa", "2021-09-30 23:59:59", 2, 1), (8, "Gil", "2021-05-05 12:00:00", 2, None),
        (9, "Hu", "2021-05-06 12:00:00", 2, 77), (10, "Io", "2021-10-01 00:00:00", 3, 2),
        (11, "Jo", "2021-11-11 12:00:00", 3, 2), (12, "Ka", "2021-02-02 12:00:00", 3, 2),
        (13, "Lu", "2021-08-01 12:00:00", None, 1), (14, "Mo", "2021-08-02 12:00:00", None, 1),
        (15, "Ny", "2021-08-03 12:00:00", None, 1), (16, "Oz", "2021-08-04 12:00:00", None, 1),
        (17, "Pi", "2021-08-05 12:00:00", 98, 1), (18, "Qi", "2021-08-06 12:00:00", 99, 1),
        (19, "Ro", "2020-12-31 23:59:59", 3, 1), (20, "Su", "2022-01-01 00:00:00", 3, 1),
        (21, "Ty", None, 3, 1),
    ]
    hires = spark.createDataFrame(
        [(i, n, t(d), dep, job) for i, n, d, dep, job in rows],
        "id long, name string, datetime timestamp_ntz, department_id long, job_id long",
    )
    return hires, departments, jobs


def test_quarterly_hires(golden):
    hires, departments, jobs = golden
    got = [tuple(r) for r in reports.quarterly_hires(hires, departments, jobs).collect()]
    assert got == [
        ("Beta", "Analyst", 0, 1, 1, 0),
        ("Gamma", "Builder", 1, 0, 0, 2),
        ("alpha", "Analyst", 2, 1, 0, 0),
        ("alpha", "Builder", 0, 0, 1, 1),
    ]


def test_departments_above_average_uses_mean_over_groups(golden):
    hires, departments, _ = golden
    assert [tuple(r) for r in reports.departments_above_average(hires, departments).collect()] == [
        (1, "alpha", 5), (2, "Beta", 4)
    ]
    mean = reports.mean_hires_per_department(hires).first()
    assert (mean["groups"], mean["hires"], mean["mean"]) == (6, 18, 3.0)


def test_by_year_equals_single_year(golden):
    hires, departments, jobs = golden
    by_year = reports.departments_above_average_by_year(hires, departments).where("year = 2021").drop("year")
    assert by_year.collect() == reports.departments_above_average(hires, departments).collect()
    all_years = reports.quarterly_hires_all_years(hires, departments, jobs).where("year = 2021").drop("year")
    assert all_years.collect() == reports.quarterly_hires(hires, departments, jobs).collect()


def test_rollup_levels_sum_to_total(golden):
    hires, departments, jobs = golden
    rows = reports.hires_rollup(hires, departments, jobs).collect()
    totals = {}
    for r in rows:
        totals[r["level"]] = totals.get(r["level"], 0) + r["hires"]
    assert set(totals.values()) == {10} and len(totals) == 4


def test_no_hires_gives_empty_reports(golden):
    hires, departments, jobs = golden
    assert reports.departments_above_average(hires, departments, year=1990).count() == 0
    assert reports.mean_hires_per_department(hires, year=1990).first()["mean"] is None
    assert quality.result_contract_check(hires, departments, jobs, year=1990).count() == 0


def test_contract_check_flags_null_names(spark, golden):
    hires, _, jobs = golden
    departments = spark.createDataFrame([(1, None), (2, "Beta")], "id long, department string")
    got = sorted(tuple(r) for r in quality.result_contract_check(hires, departments, jobs).collect())
    assert got == [
        ("departments_above_average", None, None, "department"),
        ("quarterly_hires", None, "Analyst", "department"),
        ("quarterly_hires", None, "Builder", "department"),
    ]
