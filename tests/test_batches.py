"""Batch jobs against a one-at-a-time Python application of the same rules."""

import os

import pytest
from pyspark.sql import functions as F

from hirewise.plans import batches
from hirewise.sources.tables import HiringData
from tests.sequential import decide_batches

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_admission_matches_sequential_application(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected, _ = decide_batches(data_dir)
    got = {r["batch_id"]: (r["route"], r["accepted"], r["rule"])
           for r in batches.run_batch_admission(spark, data_dir).collect()}
    assert got == {k: v[:3] for k, v in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_accepted_employee_records_match(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, inserted = decide_batches(data_dir)
    t = HiringData(spark, data_dir)
    rows = batches.accepted_employee_records(t.batch_log, t.hires).select(
        "id", "name", "datetime", "department_id", "job_id").collect()
    assert sorted(tuple(r) for r in rows) == sorted(inserted["employees"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_decisions_report_records_and_inserted(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected, _ = decide_batches(data_dir)
    t = HiringData(spark, data_dir)
    d = batches.decide_route(t.batch_log, t.jobs, "jobs").decisions.collect()
    for r in d:
        route, accepted, rule, records = expected[r["batch_id"]]
        assert (r["accepted"], r["rule"], r["records"]) == (accepted, rule, records)
        assert r["inserted"] == (records if accepted else 0)


def test_batch_size_check_rules(spark):
    # Made-up request bodies for the test.
    log = spark.createDataFrame(
        [
            (1, "jobs", "[{"),
            (2, "jobs", '{"id": 1, "job": "x"}'),
            (3, "jobs", "[]"),
            (4, "jobs", "[" + ",".join(['{"id":%d,"job":"j%d"}' % (i, i) for i in range(1001)]) + "]"),
            (5, "jobs", "[" + ",".join(['{"id":%d,"job":"j%d"}' % (i, i) for i in range(1000)]) + "]"),
            (6, "jobs", ' [ {"id": 1, "job": "x"} ] '),
            (6, "jobs", ' [ {"id": 1, "job": "x"} ] '),
        ],
        "batch_id long, route string, body string",
    ).withColumn("received_at", F.current_timestamp())
    got = {r["batch_id"]: (r["rule"], r["records"]) for r in batches.batch_size_check(log).collect()}
    assert got == {1: ("not_json", None), 2: ("not_array", None), 3: ("too_small", 0), 4: ("too_large", 1001)}


def test_validation_rules_per_field(spark):
    # Made-up employee records for the test, one violation each.
    body = (
        '[{"id":1,"name":"a","datetime":"2021-01-01T00:00:00","department_id":1,"job_id":1},'
        '{"id":"2","name":"b","datetime":1609459200,"department_id":12.0,"job_id":"+3"},'
        '{"id":3.5,"name":"c","datetime":"2021-01-01","department_id":1,"job_id":1},'
        '{"id":4,"name":5,"datetime":"2021-12-31T23:30:00-05:00","department_id":1,"job_id":1},'
        '{"id":5,"name":"e","datetime":"2021-02-30T10:00:00","department_id":1,"job_id":1},'
        '{"id":6,"name":"f","datetime":"2021","department_id":1,"job_id":1},'
        '{"id":7,"name":"g","datetime":"2021-01-01 10:00:00Z","department_id":null,"job_id":1},'
        '{"id":8,"name":"h","datetime":"2021-01-01T10:00:00.5","department_id":1},'
        '5]'
    )
    log = spark.createDataFrame([(1, "employees", body)], "batch_id long, route string, body string").withColumn(
        "received_at", F.current_timestamp()
    )
    got = sorted((r["pos"], r["field"], r["rule"]) for r in batches.validate_batch_records(log).collect())
    assert got == [
        (2, "id", "not_integer"),
        (3, "name", "not_string"),
        (4, "datetime", "not_timestamp"),
        (5, "datetime", "not_timestamp"),
        (6, "department_id", "null"),
        (7, "job_id", "missing"),
        (8, None, "not_object"),
    ]


def test_batch_records_kinds_and_keys(spark):
    # Made-up request body for the test.
    log = spark.createDataFrame(
        [(1, "jobs", '[{"b":1,"a":2}, [1], "s", 1.5, true, null]')], "batch_id long, route string, body string"
    ).withColumn("received_at", F.current_timestamp())
    got = [(r["pos"], r["kind"], r["keys"]) for r in batches.batch_records(log).orderBy("pos").collect()]
    assert got == [(0, "object", ["a", "b"]), (1, "array", None), (2, "string", None), (3, "number", None),
                   (4, "boolean", None), (5, "null", None)]


def test_job_batches_in_order(spark):
    import datetime as dt

    jobs = spark.createDataFrame([(1, "Analyst"), (2, "Builder"), (3, "Unused")], "id long, job string")
    # Made-up request bodies for the test, applied in this order.
    bodies = [
        '[{"id":10,"job":"a","extra":1}]',
        '[{"id":"11","job":"b"},{"id":12.0,"job":""}]',
        '[{"id":13.5,"job":"c"}]',
        '[{"id":14,"job":5}]',
        '[{"id":15,"job":"d"},{"id":16}]',
        '[{"id":17,"job":null}]',
        "[]",
        '{"id":18,"job":"e"}',
        "[{",
        '[{"id":19,"job":"f"},{"id":19,"job":"g"}]',
        '[{"id":1,"job":"h"}]',
        '[{"id":20,"job":"Analyst"}]',
        '[{"id":21,"job":"analyst"}]',
        '[{"id":10,"job":"i"},{"id":22,"job":"j"}]',
        '[{"id":22,"job":"k"}]',
    ]
    start = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [(i + 1, "jobs", start + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)],
        "batch_id long, route string, received_at timestamp, body string",
    )
    d = batches.decide_route(log, jobs, "jobs")
    got = {r["batch_id"]: r["rule"] for r in d.decisions.collect()}
    assert got == {
        1: None, 2: None, 3: "invalid_record", 4: "invalid_record", 5: "invalid_record", 6: "invalid_record",
        7: "size", 8: "not_array", 9: "not_json", 10: "repeated_id", 11: "id_exists", 12: "name_exists",
        13: None, 14: "id_exists", 15: None,
    }
    rows = sorted(tuple(r) for r in d.inserted_rows.select("id", "job").collect())
    assert rows == [(10, "a"), (11, "b"), (12, ""), (21, "analyst"), (22, "k")]
