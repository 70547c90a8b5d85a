"""Jobs that stop after any of their writes and start again, with another job in between."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from hirewise.plans import batches, loads
from hirewise.plans.replay import replay_service_log
from hirewise.sources.tables import read_table, table_path
from tests.helpers import spark_rows


class Stopped(Exception):
    pass


def stop_after(patch, part):
    """Let the next write to a path that contains ``part`` be the last one."""
    write = DataFrameWriter.parquet

    def parquet(self, path, *args, **options):
        write(self, path, *args, **options)
        if part in path:
            raise Stopped(f"Stopped after {path}")

    patch.setattr(DataFrameWriter, "parquet", parquet)


def _jobs_folder(spark, root):
    """A stored jobs table, a CSV load of job 5 and a batch of job 5; all made up for the test."""
    spark.createDataFrame([(1, "Cook")], "id long, job string").write.parquet(table_path(root, "jobs"))
    requests = spark.createDataFrame([(1, "jobs", "a.csv")], "request_id long, table_name string, file_name string")
    requests = requests.selectExpr("*", "timestamp'2021-01-01 00:00:00' AS requested_at")
    files = spark.createDataFrame([("a.csv",)], "file_name string")
    lines = spark.createDataFrame([("a.csv", 1, "5,Baker"), ("a.csv", 2, ",Driver")],
                                  "file_name string, line_no long, line string")
    log = spark.createDataFrame([(9, "jobs", '[{"id": 5, "job": "Pilot"}]')], "batch_id long, route string, body string")
    return (requests, files, lines), log.selectExpr("*", "timestamp'2021-01-02 00:00:00' AS received_at")


@pytest.mark.parametrize("part, load_counts", [
    ("/rows/", False), ("/decisions/", False), ("/committed/", True), ("/jobs.parquet", True), ("/applied/", True)])
def test_stopped_load_and_another_writer(spark, scratch_dir, monkeypatch, part, load_counts):
    load, log = _jobs_folder(spark, scratch_dir)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after(patch, part)
        loads.load_requested_files(spark, scratch_dir, *load, "jobs")
    batch = batches.append_batches(spark, scratch_dir, log, "jobs").first()
    again = loads.load_requested_files(spark, scratch_dir, *load, "jobs").first()
    assert (batch["accepted"], again["status"]) == ((False, "loaded") if load_counts else (True, "rejected"))
    stored = sorted(spark_rows(read_table(spark, scratch_dir, "jobs")))
    assert stored == ([(1, "Cook"), (5, "Baker"), (6, "Driver")] if load_counts else [(1, "Cook"), (5, "Pilot")])


def test_file_without_ids_loads_each_time(spark, scratch_dir):
    spark.createDataFrame([(1, None, None, None, None)], read_schema()).write.parquet(
        table_path(scratch_dir, "hired_employees"))
    requests = spark.createDataFrame([(i, "hired_employees", "a.csv") for i in (1, 2)],
                                     "request_id long, table_name string, file_name string")
    requests = requests.selectExpr("*", "timestamp'2021-01-01 00:00:00' AS requested_at")
    lines = spark.createDataFrame([("a.csv", 1, ",Ana,,,"), ("b.csv", 1, "70,x")],  # made up for the test
                                  "file_name string, line_no long, line string")
    got = loads.load_requested_files(spark, scratch_dir, requests, lines.select("file_name"), lines, "hired_employees")
    assert {r["status"] for r in got.collect()} == {"loaded"}
    assert sorted(r["id"] for r in read_table(spark, scratch_dir, "hired_employees").collect()) == [1, 71, 72]


def read_schema():
    return "id long, name string, datetime timestamp_ntz, department_id long, job_id long"


def test_replay_takes_events_added_later(spark, scratch_dir):
    load, log = _jobs_folder(spark, scratch_dir)
    for name, column in (("departments", "department string"), ("hired_employees", None)):
        spark.createDataFrame([], f"id long, {column}" if column else read_schema()).write.parquet(
            table_path(scratch_dir, name))
    first = replay_service_log(spark, scratch_dir, load[0].limit(0), *load[1:], log)
    assert {r["table_name"]: tuple(r)[1:] for r in first.collect()}["jobs"] == (2, 0, 1)
    requests = load[0].selectExpr("request_id", "table_name", "'b.csv' AS file_name", "requested_at")
    files = load[1].selectExpr("'b.csv' AS file_name")
    lines = load[2].selectExpr("'b.csv' AS file_name", "line_no", "replace(line, '5', '8') AS line")
    later = replay_service_log(spark, scratch_dir, requests, files, lines, log)
    assert {r["table_name"]: tuple(r)[1:] for r in later.collect()}["jobs"] == (4, 1, 1)
