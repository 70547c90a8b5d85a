"""CSV parsing and load jobs against a one-at-a-time Python application of the rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirewise.plans import loads
from hirewise.sources.landing import parse_lines
from hirewise.sources.tables import HiringData, read_table, table_path
from tests.sequential import decide_loads, parse_line, read

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _stage(spark, data_dir, scratch):
    for name in ("departments", "jobs", "hired_employees"):
        read_table(spark, data_dir, name).write.parquet(table_path(scratch, name))
    return scratch


@pytest.mark.parametrize("folder", FOLDERS)
def test_employee_scan_matches_line_rules(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r["file_name"], r["line_no"]): (r["id"], r["name"], r["datetime"], r["department_id"], r["job_id"],
                                            r["malformed"])
           for r in loads.run_csv_scan_hired_employees(spark, data_dir).collect()}
    files = {r["file_name"] for r in read(f"{data_dir}/load_requests.parquet")
             if r["table_name"] == "hired_employees"}
    expected = {}
    for r in read(f"{data_dir}/landing_lines.parquet"):
        if r["file_name"] in files and r["line"].strip() != "":
            values, reason = parse_line(r["line"], "hired_employees")
            expected[(r["file_name"], r["line_no"])] = (*values, reason is not None)
    assert got == expected


def test_malformed_reasons(spark):
    # Made-up landing lines for the test.
    lines = spark.createDataFrame(
        [
            ("f", 1, "1,Ana,2021-03-31T23:59:59Z,1,1"),
            ("f", 2, "2,,,,"),
            ("f", 3, "3,Bo,nope,1,1"),
            ("f", 4, "x,Cy,2021-01-01T00:00:00Z,1,1"),
            ("f", 5, "5,Di"),
            ("f", 6, "6,Ed,2021-01-01T00:00:00Z,1,1,extra"),
            ("f", 7, "2147483648,Fa,2021-01-01,1,1"),
            ("f", 8, '8,"G, H",2021-12-31T23:30:00-05:00,1,1'),
            ("f", 9, " 9, Io ,2021-06-01 10:00:00,1.0,1"),
            ("f", 10, '10,"",2021-06-01T10:00:00,1,1'),
            ("f", 11, ""),
            ("f", 12, ',"say ""hi""",2021-02-30,+4,-5'),
        ],
        "file_name string, line_no long, line string",
    )
    rows = {r["line_no"]: r for r in parse_lines(lines, "hired_employees").collect()}
    assert 11 not in rows
    assert rows[1]["reason"] is None and rows[1]["datetime"] == dt.datetime(2021, 3, 31, 23, 59, 59)
    assert rows[2]["reason"] is None and rows[2]["name"] is None and rows[2]["id"] == 2
    assert rows[3]["reason"] == "bad_value" and rows[3]["datetime"] is None
    assert rows[4]["reason"] == "bad_value" and rows[4]["id"] is None
    assert rows[5]["reason"] == "too_few_fields" and rows[5]["job_id"] is None
    assert rows[6]["reason"] == "too_many_fields" and rows[6]["job_id"] == 1
    assert rows[7]["reason"] == "bad_value" and rows[7]["datetime"] == dt.datetime(2021, 1, 1)
    assert rows[8]["reason"] is None and rows[8]["name"] == "G, H"
    assert rows[8]["datetime"] == dt.datetime(2022, 1, 1, 4, 30)
    assert rows[9]["reason"] == "bad_value" and rows[9]["name"] == " Io " and rows[9]["department_id"] is None
    assert rows[10]["reason"] is None and rows[10]["name"] is None
    assert rows[12]["name"] == 'say "hi"' and rows[12]["datetime"] is None
    assert (rows[12]["department_id"], rows[12]["job_id"]) == (4, -5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_assigned_ids_are_new_and_distinct(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = HiringData(spark, data_dir)
    scanned = loads.csv_scan_hired_employees(t.landing_lines, t.load_requests)
    assigned = loads.assign_missing_ids(t.landing_lines, t.load_requests, t.hires)
    joined = assigned.join(scanned.select("file_name", "line_no", F.col("id").alias("parsed")),
                           ["file_name", "line_no"])
    top = max(t.hires.agg(F.max("id")).first()[0] or 0, scanned.agg(F.max("id")).first()[0] or 0)
    rows = joined.collect()
    assert len(rows) == scanned.count()
    new = [r["id"] for r in rows if r["parsed"] is None]
    assert all(r["id"] == r["parsed"] for r in rows if r["parsed"] is not None)
    assert len(set(new)) == len(new) and all(i > top for i in new)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table", ["hired_employees", "departments", "jobs"])
def test_load_decisions_match_sequential_application(spark, data_root, folder, table, scratch_dir):
    data_dir = os.path.join(data_root, folder)
    t = HiringData(spark, data_dir)
    wh = _stage(spark, data_dir, scratch_dir)
    got = loads.load_requested_files(spark, wh, t.load_requests, t.landing_files, t.landing_lines, table)
    got = {r["request_id"]: (r["status"], r["inserted"]) for r in got.collect()}
    assert got == decide_loads(data_dir, table)
    before = t.table(table).count()
    after = read_table(spark, wh, table)
    assert after.count() == before + sum(n for _, n in got.values())
    assert after.select("id").distinct().count() == after.count()


def test_rerun_applies_nothing_twice(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    t = HiringData(spark, data_dir)
    wh = _stage(spark, data_dir, scratch_dir)
    first = loads.load_requested_files(spark, wh, t.load_requests, t.landing_files, t.landing_lines,
                                       "hired_employees").collect()
    count = read_table(spark, wh, "hired_employees").count()
    second = loads.load_requested_files(spark, wh, t.load_requests, t.landing_files, t.landing_lines,
                                        "hired_employees").collect()
    assert sorted(first) == sorted(second)
    assert read_table(spark, wh, "hired_employees").count() == count


def test_single_load_raises_distinct_errors(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    t = HiringData(spark, data_dir)
    wh = _stage(spark, data_dir, scratch_dir)
    with pytest.raises(loads.UnknownTableError):
        loads.load_csv(spark, wh, "employees", "x.csv", t.landing_files, t.landing_lines)
    with pytest.raises(loads.MissingFileError):
        loads.load_csv(spark, wh, "jobs", "no-such-file.csv", t.landing_files, t.landing_lines)
    first_jobs_file = t.landing_files.where(F.col("file_name").startswith("jobs")).orderBy("file_name").first()
    if first_jobs_file is not None:
        n = loads.load_csv(spark, wh, "jobs", first_jobs_file["file_name"], t.landing_files, t.landing_lines)
        assert n >= 0
        with pytest.raises(loads.LoadRejectedError):
            loads.load_csv(spark, wh, "jobs", first_jobs_file["file_name"], t.landing_files, t.landing_lines)


def test_malformed_lines_are_set_aside_once(spark, tmp_path):
    # Made-up landing lines for the test; the second run brings one more file.
    lines = spark.createDataFrame(
        [("a", 1, "1,Ana"), ("a", 2, "1,Ana"), ("a", 3, "2,Bo,2021-01-01T00:00:00Z,1,1"), ("b", 1, "x")],
        "file_name string, line_no long, line string")
    requests = spark.createDataFrame(
        [(1, "hired_employees", "a"), (2, "hired_employees", "b")], "request_id long, table_name string, file_name string")
    path = str(tmp_path / "malformed.parquet")
    runs = [lines.where("file_name = 'a'"), lines.where("file_name = 'a'"), lines]
    found = [loads.quarantine_malformed_lines(part, requests, path).select("file_name", "line_no").collect() for part in runs]
    assert [sorted(map(tuple, rows)) for rows in found] == [[("a", 1), ("a", 2)]] * 2 + [[("a", 1), ("a", 2), ("b", 1)]]
