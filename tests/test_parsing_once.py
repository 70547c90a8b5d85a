"""Jobs parse their input once, and no task's share grows with the tables."""

from pyspark.sql import functions as F

from hirewise.functions.values import timestamp_text
from hirewise.operators import admission, partitioning
from hirewise.plans import audit, batches, loads, replay
from hirewise.sources.tables import STORED_TABLES, table_path


def test_rows_are_dealt_by_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_EACH", 10)
    slots = spark.sparkContext.defaultParallelism
    assert partitioning.by_size(spark.range(5), 5, "id").rdd.getNumPartitions() == slots
    assert partitioning.by_size(spark.range(5), 100 * slots + 1, "id").rdd.getNumPartitions() == 10 * slots + 1


def test_missing_ids_are_assigned_to_rows_parsed_before(spark, capsys):
    # Made-up lines, one without an id and one with quotes.
    lines = spark.createDataFrame([("a.csv", 1, ",Ana,,,"), ("a.csv", 2, '7,"Li, B",,,'), ("a.csv", 3, '"9",C,,,')],
                                  "file_name string, line_no long, line string")
    requests = spark.createDataFrame([(1, "hired_employees", "a.csv")], "request_id long, table_name string, file_name string")
    got = loads.assign_missing_ids(lines, requests, spark.createDataFrame([(20,)], "id long"))
    assert sorted(map(tuple, got.collect())) == [("a.csv", 1, 21), ("a.csv", 2, 7), ("a.csv", 3, 9)]
    got.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_batch_bodies_are_parsed_once(spark, monkeypatch, capsys):
    plans, write = [], batches.cut_lineage

    def noted(df):
        df.explain()
        plans.append(capsys.readouterr().out.lower().replace("_", ""))
        return write(df)

    monkeypatch.setattr(batches, "cut_lineage", noted)
    log = spark.createDataFrame([(1, "jobs", '[{"id": 1, "job": "Cook"}]')],  # made up for the test
                                "batch_id long, route string, body string").selectExpr("*", "now() AS received_at")
    found = batches.route_units(log, spark.createDataFrame([], "id long, job string"), "jobs")
    assert [tuple(r) for r in found.typed.select("batch_id", "pos", "id", "job").collect()] == [(1, 0, 1, "Cook")]
    assert ["trycast(json" in plan for plan in plans].count(True) == 1


def test_only_disputed_keys_are_followed(spark, monkeypatch):
    followed, admit = [], admission.admit_in_order

    def noted(candidates, keys):
        followed.extend(sorted(map(tuple, keys.select("unit", "key").collect())))
        return admit(candidates, keys)

    monkeypatch.setattr(admission, "admit_in_order", noted)
    units = spark.createDataFrame([(u, i, None, None) for i, u in enumerate("abcd")], "unit string, ord int, pre string, late string")
    keys = spark.createDataFrame([("a", "id", "1"), ("a", "id", "2"), ("b", "id", "2"), ("b", "id", "3"), ("c", "id", "4"),
                                  ("c", "id", "5"), ("d", "id", "3"), ("d", "name", "4")], "unit string, kind string, key string")
    stored = spark.createDataFrame([("id", "5"), ("id", "6"), ("name", "1")], "kind string, key string")
    found = admission.decide_units(units, keys, stored)
    assert sorted(map(tuple, found.collect())) == [("a", None), ("b", "id_exists"), ("c", "id_exists"), ("d", None)]
    assert followed == [("a", "2"), ("b", "2"), ("b", "3"), ("c", "5"), ("d", "3")]


def test_timestamps_are_searched_for_a_fraction_only(spark, capsys):
    texts = spark.createDataFrame([("2021-02-03T04:05:06+01:30",), ("2021-02-30",)], "t string")
    got = texts.select(timestamp_text(F.col("t"), keep_wall_clock=False).cast("string").alias("t"))
    assert [r.t for r in got.collect()] == ["2021-02-03 02:35:06", None]
    got.explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1


def test_ceiling_of_new_ids_is_found_once(spark, capsys):
    rows = spark.createDataFrame([("a.csv", 1, None), ("a.csv", 2, 7), ("a.csv", 3, None)], "file_name string, line_no long, id int")
    got = loads.with_assigned_ids(rows, spark.range(20, 21), rows)
    got.explain()
    assert capsys.readouterr().out.count("Range (20, 21") == 1
    found = {r.line_no: r.id for r in got.collect()}
    assert found.pop(2) == 7 and sorted(found.values()) == [21, 22]


def test_audit_uses_the_rows_that_the_loads_parsed(spark, scratch_dir, monkeypatch):
    scanned, scan = [], loads.scan_files

    def noted(lines, requests, table):
        scanned.append(table)
        return scan(lines, requests, table)

    monkeypatch.setattr(loads, "scan_files", noted)
    for name, spec in STORED_TABLES.items():
        rows = [(1, "Cook")] if name == "jobs" else []
        spark.createDataFrame(rows, spec.schema).write.parquet(table_path(scratch_dir, name))
    # Made-up files: one that loads, one that clashes with a stored job, one that is absent and one sent to no table.
    requests = spark.createDataFrame([(1, "jobs", "a.csv"), (2, "jobs", "b.csv"), (3, "jobs", "b.csv"), (4, "jobs", "c.csv"), (5, None, "a.csv")],
                                     "request_id long, table_name string, file_name string").selectExpr("*", "now() AS requested_at")
    lines = spark.createDataFrame([("a.csv", 1, "5,Baker"), ("a.csv", 2, ",Driver"), ("b.csv", 1, "1,cook"), ("b.csv", 2, "1,Cook"),
                                   ("b.csv", 3, ",Pilot"), ("b.csv", 4, " "), ("b.csv", 5, "9,"), ("c.csv", 1, "8,Nurse")],
                                  "file_name string, line_no long, line string")
    files = spark.createDataFrame([("a.csv",), ("b.csv",)], "file_name string")
    landing = loads.LandingRows(lines, requests)
    loads.load_all_requests(spark, scratch_dir, requests, files, lines, landing)
    got = audit.audit_csv_loads(spark, scratch_dir, requests, files, lines, landing).collect()
    assert sorted((r.file_name, r.line_no, r.id, r.status, r.differs) for r in got) == [
        ("a.csv", 1, 5, "loaded", None), ("a.csv", 2, None, "loaded", None), ("b.csv", 1, 1, "different", ["job"]),
        ("b.csv", 2, 1, "same", None), ("b.csv", 3, None, "no_id", None), ("b.csv", 5, 9, "missing", None)]
    assert sorted(scanned) == sorted(STORED_TABLES)


def _history(spark):
    """Stored tables, a file of hires and a batch log with a copy, unknown routes and odd bodies; all made up for the test."""
    stored = {name: spark.createDataFrame([], spec.schema) for name, spec in STORED_TABLES.items()}
    stored["hired_employees"] = spark.range(20, 21).selectExpr(
        "id", "'Ana' AS name", "CAST(NULL AS timestamp_ntz) AS datetime", "1L AS department_id", "1L AS job_id")
    requests = spark.createDataFrame([(1, "hired_employees", "a.csv")], "request_id long, table_name string, file_name string")
    lines = spark.createDataFrame([("a.csv", 1, ",Bo,,,"), ("a.csv", 2, "7,Cy,,,")], "file_name string, line_no long, line string")
    hire = '[{"id": %d, "name": "Di", "datetime": "2021-01-01", "department_id": 1, "job_id": 1}]'
    log = spark.createDataFrame([(1, "employees", hire % 30), (1, "employees", hire % 30), (2, "employees", hire % 20), (3, "other", hire % 40),
                                 (4, None, hire % 50), (5, "employees", None), (6, "employees", "[]"), (6, "jobs", "[")],
                                "batch_id long, route string, body string")
    at = "timestamp'2021-01-01 00:00:00'"
    return (requests.selectExpr("*", f"{at} AS requested_at"), lines.select("file_name").distinct(), lines,
            log.selectExpr("*", f"{at} AS received_at"), stored)


def test_history_does_not_look_for_the_largest_id_again(spark, capsys):
    got = replay.hire_lineage(*_history(spark))
    got.explain()
    assert "Range (20, 21" not in capsys.readouterr().out
    assert sorted((r.source, r.event_id, r.position, r.id) for r in got.collect()) == [
        ("batch", 1, 0, 30), ("csv", 1, 1, 51), ("csv", 1, 2, 7)]


def test_history_parses_each_batch_body_once(spark, monkeypatch):
    parsed, parse = [], F.try_parse_json
    monkeypatch.setattr(F, "try_parse_json", lambda body: parsed.append(body) or parse(body))
    *events, stored = _history(spark)
    assert replay.hire_lineage(*events, stored).count() == 3
    assert replay.hire_lineage(*events[:3], events[3].limit(0), stored).count() == 2
    assert len(parsed) == 2
