"""Name folding, estimates and batch-derived reports against brute-force versions."""

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirewise.plans import batches, estimates, quality, reports
from hirewise.sources.tables import HiringData
from tests.sequential import decide_batches, read


def _fold(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_name_collisions(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = []
    for table, col in (("departments", "department"), ("jobs", "job")):
        groups = defaultdict(list)
        for r in read(f"{data_dir}/{table}.parquet"):
            if r[col] is not None:
                groups[_fold(r[col])].append((r["id"], r[col]))
        for norm, members in groups.items():
            if len(members) >= 2:
                members.sort()
                expected.append((table, norm, [m[0] for m in members], [m[1] for m in members]))
    got = [(r[0], r[1], list(r[2]), list(r[3])) for r in quality.run_dimension_name_collisions(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_folding_ignores_case_padding_and_form(spark):
    # Made-up names for the test: composed vs decomposed accents, case and spacing.
    deps = spark.createDataFrame(
        [(1, "Café  Bar"), (2, " café bar"), (3, "CAFÉ BAR "), (4, "Other"), (5, None)],
        "id long, department string",
    )
    jobs = spark.createDataFrame([(1, "x")], "id long, job string")
    got = quality.dimension_name_collisions(deps, jobs).collect()
    assert len(got) == 1 and list(got[0]["ids"]) == [1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_name_estimates_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = defaultdict(set)
    hires = defaultdict(int)
    for r in read(f"{data_dir}/hired_employees.parquet"):
        hires[r["department_id"]] += 1
        if r["name"] is not None:
            exact[r["department_id"]].add(r["name"])
    for r in estimates.run_approx_distinct_names_by_department(spark, data_dir).collect():
        d = r["department_id"]
        assert r["hires"] == hires[d]
        assert abs(r["distinct_names"] - len(exact[d])) <= 0.05 * len(exact[d])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_size_percentiles_within_one_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    decided, _ = decide_batches(data_dir)
    counts = defaultdict(list)
    for route, _, _, records in decided.values():
        if records is not None:
            counts[route].append(records)
    for r in batches.run_batch_size_percentiles(spark, data_dir).collect():
        xs = sorted(counts[r["route"]])
        assert r["batches"] == len(xs)
        for p, got in ((50, r["p50"]), (90, r["p90"]), (99, r["p99"])):
            exact_pos = next(i for i, _ in enumerate(xs) if (i + 1) >= p / 100 * len(xs))
            positions = [i for i, x in enumerate(xs) if x == got]
            assert positions and min(abs(i - exact_pos) for i in positions) <= max(1, 0.01 * len(xs))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejection_summary_and_late_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    decided, _ = decide_batches(data_dir)
    expected = defaultdict(lambda: [0, 0])
    for route, accepted, rule, records in decided.values():
        e = expected[(route, "accepted" if accepted else rule)]
        e[0] += 1
        e[1] += records or 0
    got = {(r["route"], r["rule"]): [r["batches"], r["records"]]
           for r in batches.run_batch_rejection_summary(spark, data_dir).collect()}
    assert got == dict(expected)

    t = HiringData(spark, data_dir)
    accepted = batches.accepted_employee_records(t.batch_log, t.hires).collect()
    late = {r["id"]: r for r in batches.run_late_batch_records(spark, data_dir).collect()}
    for r in accepted:
        lag = r["received_at"].replace(tzinfo=None) - r["datetime"] if r["datetime"] else None
        if lag is not None and lag > dt.timedelta(days=90):
            assert late[r["id"]]["lag_days"] == lag.days
        else:
            assert r["id"] not in late


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_after_batches_adds_accepted_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = HiringData(spark, data_dir)
    _, inserted = decide_batches(data_dir)
    added = spark.createDataFrame(
        inserted["employees"], "id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    expected = reports.quarterly_hires(t.hires.unionByName(added), t.departments, t.jobs).collect()
    got = batches.run_quarterly_hires_after_batches(spark, data_dir).collect()
    assert got == expected
    base = {(r[0], r[1]): tuple(r[2:]) for r in reports.run_quarterly_hires(spark, data_dir).collect()}
    for r in got:
        if (r[0], r[1]) in base:
            assert all(a >= b for a, b in zip(tuple(r[2:]), base[(r[0], r[1])]))


def test_top_jobs_ranks_are_dense_and_bounded(spark, data_root):
    rows = reports.run_top_jobs_per_department(spark, os.path.join(data_root, "sf0.01")).collect()
    by_dep = defaultdict(list)
    for r in rows:
        by_dep[r["department_id"]].append((r["rank"], r["hires"], r["job_id"]))
    for ranks in by_dep.values():
        ranks.sort()
        assert [r[0] for r in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 3
        assert all((a[1], -a[2]) > (b[1], -b[2]) for a, b in zip(ranks, ranks[1:]))


def test_forecast_matches_least_squares(spark, data_root):
    import numpy as np

    data_dir = os.path.join(data_root, "sf0.01")
    t = HiringData(spark, data_dir)
    known = {r["id"] for r in t.departments.collect()}
    per = defaultdict(lambda: np.zeros(24))
    for r in read(f"{data_dir}/hired_employees.parquet"):
        d = r["datetime"]
        if d is not None and r["department_id"] in known and dt.datetime(2018, 1, 1) <= d < dt.datetime(2024, 1, 1):
            per[r["department_id"]][(d.year - 2018) * 4 + (d.month - 1) // 3] += 1
    got = {r["id"]: r for r in reports_forecast(spark, data_dir)}
    expected_ids = {k for k, v in per.items() if (v > 0).sum() >= 4}
    assert set(got) == expected_ids
    for k in expected_ids:
        slope, intercept = np.polyfit(np.arange(24), per[k], 1)
        assert got[k]["slope"] == pytest.approx(slope, abs=1e-9)
        assert got[k]["intercept"] == pytest.approx(intercept, abs=1e-9)
        assert got[k]["forecast"] == pytest.approx(intercept + 24 * slope, abs=1e-9)


def reports_forecast(spark, data_dir):
    from hirewise.plans import trends

    return trends.run_department_hire_forecast(spark, data_dir).collect()


def test_plans_push_year_bounds_and_scan_fact_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    q = reports.run_quarterly_hires(spark, data_dir)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan
    assert "LessThan(datetime" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    above = reports.run_departments_above_average(spark, data_dir)
    above.collect()
    final = above._jdf.queryExecution().executedPlan().toString()
    final = final[: final.find("== Initial Plan ==")]
    fact_scans = [line for line in final.splitlines() if "FileScan parquet" in line and "hired_employees" in line]
    assert len(fact_scans) == 1 and "ReusedExchange" in final
    t = HiringData(spark, data_dir)
    scanned = t.hires.where(F.col("datetime").isNotNull()).select("id")
    assert "ReadSchema: struct<id:bigint,datetime:timestamp_ntz>" in scanned._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_laws(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = HiringData(spark, data_dir)
    from hirewise.functions.calendar import in_year
    from hirewise.plans import trends

    joined_2021 = reports.hires_enriched(t.hires, t.departments, t.jobs).where(in_year("datetime", 2021)).count()
    q = reports.run_quarterly_hires(spark, data_dir).agg(F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4")))
    assert (q.first()[0] or 0) == joined_2021
    year_rows = t.hires.where(in_year("datetime", 2021)).count()
    assert (reports.run_hires_per_department(spark, data_dir).agg(F.sum("hired")).first()[0] or 0) == year_rows
    dated = t.hires.where(F.col("datetime").isNotNull()).count()
    assert trends.run_monthly_hires_by_department(spark, data_dir).agg(F.sum("hires")).first()[0] == dated
    assert reports.run_hires_by_year(spark, data_dir).agg(F.sum("hires")).first()[0] == t.hires.count()
    # Splitting the fact differently changes no report.
    spread_out = reports.quarterly_hires(t.hires.repartition(5), t.departments, t.jobs).collect()
    assert spread_out == reports.run_quarterly_hires(spark, data_dir).collect()
