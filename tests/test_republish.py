"""Loading a folder, merging, cleaning, tracing and restoring, against plain versions of the rules."""

import itertools
import os
import random
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirewise.operators.admission import admit_in_order
from hirewise.plans import loads, replay, reports, republish
from hirewise.sources.storage import new_release
from hirewise.sources.tables import STORED_TABLES, HiringData, current_path, hires_in_year, read_table, table_path, write_table
from tests import sequential

STORED = ("departments", "jobs", "hired_employees")


def test_folder_loads_like_its_lines_whatever_ends_them(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    os.makedirs(f"{tmp_path}/given")
    for table in STORED:  # the plain version starts from empty tables too
        empty = pq.read_schema(f"{data_dir}/{table}.parquet").empty_table()
        pq.write_table(empty, f"{tmp_path}/given/{table}.parquet")
    for table in ("load_requests", "landing_files", "landing_lines"):
        os.symlink(f"{data_dir}/{table}.parquet", f"{tmp_path}/given/{table}.parquet")
    os.mkdir(f"{tmp_path}/landing")
    lines = {}
    for row in sequential.read(f"{data_dir}/landing_lines.parquet", "SELECT * FROM t ORDER BY file_name, line_no"):
        lines.setdefault(row["file_name"], []).append(row["line"])
    ends = itertools.cycle(["\r\n", "\n", "\r"])
    for row, line_end in zip(sequential.read(f"{data_dir}/landing_files.parquet"), ends):
        with open(f"{tmp_path}/landing/{row['file_name']}", "wb") as file:
            file.write(line_end.join(lines.get(row["file_name"], [])).encode())
    wanted = {}
    for table in STORED:
        wanted |= sequential.decide_loads(f"{tmp_path}/given", table)
    requests = HiringData(spark, data_dir).load_requests
    warehouse = f"{tmp_path}/warehouse"
    found = {r["request_id"]: (r["status"], r["inserted"])
             for r in loads.migrate_folder(spark, warehouse, f"{tmp_path}/landing", requests).collect()}
    unknown = {r["request_id"] for r in requests.collect()} - wanted.keys()
    assert found == wanted | {i: ("unknown_table", 0) for i in unknown}
    assert sum(read_table(spark, warehouse, t).count() for t in STORED) == sum(n for _, n in found.values())


def test_one_file_is_loaded_by_its_path(spark, tmp_path):
    (tmp_path / "jobs.csv").write_bytes(b"1,Cook\r2,Baker")
    warehouse = f"{tmp_path}/warehouse"
    for table in STORED:
        write_table(read_empty(spark, table), table_path(warehouse, table), by_year=False)
    with pytest.raises(loads.UnknownTableError):
        loads.load_csv_file(spark, warehouse, "job", f"{tmp_path}/jobs.csv")
    with pytest.raises(loads.MissingFileError):
        loads.load_csv_file(spark, warehouse, "jobs", f"{tmp_path}/none.csv")
    assert loads.load_csv_file(spark, warehouse, "jobs", f"{tmp_path}/jobs.csv") == 2
    with pytest.raises(loads.LoadRejectedError):
        loads.load_csv_file(spark, warehouse, "jobs", f"{tmp_path}/jobs.csv")
    assert sorted(map(tuple, read_table(spark, warehouse, "jobs").collect())) == [(1, "Cook"), (2, "Baker")]


def read_empty(spark, table):
    return spark.createDataFrame([], STORED_TABLES[table].schema)


def seeded(spark, data_dir, root, by_year=False):
    for table in STORED:
        write_table(read_table(spark, data_dir, table), table_path(root, table), by_year and table == "hired_employees")
    return root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("by_year", [False, True])
def test_merge_replaces_rows_by_the_last_sent(spark, data_root, tmp_path, folder, by_year):
    data_dir = f"{data_root}/{folder}"
    warehouse = seeded(spark, data_dir, str(tmp_path), by_year)
    t = HiringData(spark, data_dir)
    wanted = {r["id"]: (*list(r.values())[1:], "kept") for r in sequential.read(f"{data_dir}/hired_employees.parquet")}
    given, files = set(wanted), sequential.file_rows(data_dir, "hired_employees")
    present = {r["file_name"] for r in sequential.read(f"{data_dir}/landing_files.parquet")}
    for r in sorted(sequential.read(f"{data_dir}/load_requests.parquet"), key=lambda r: (r["requested_at"], r["request_id"])):
        if r["table_name"] == "hired_employees" and r["file_name"] in present:
            for _, values in files[r["file_name"]]:
                if values[0] is not None:
                    wanted[values[0]] = (*values[1:], "updated" if values[0] in given else "inserted")

    def merge():
        rows = republish.merge_employee_files(spark, warehouse, t.load_requests, t.landing_files, t.landing_lines).collect()
        assert len(rows) == len(wanted)
        return {r["id"]: tuple(r)[1:] for r in rows}

    assert merge() == wanted
    stored = {r["id"]: tuple(r)[1:] for r in read_table(spark, warehouse, "hired_employees").collect()}
    assert stored == {i: row[:-1] for i, row in wanted.items()}
    assert {i: row[:-1] for i, row in merge().items()} == stored


def test_a_stopped_merge_leaves_the_old_table(spark, data_root, tmp_path, monkeypatch):
    warehouse, t = seeded(spark, f"{data_root}/sf0.001", str(tmp_path)), HiringData(spark, f"{data_root}/sf0.001")
    before = sorted(read_table(spark, warehouse, "hired_employees").collect(), key=lambda r: r["id"])
    args = (spark, warehouse, t.load_requests, t.landing_files, t.landing_lines)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(republish, "publish", stop)
        with pytest.raises(InterruptedError):
            republish.merge_employee_files(*args)
    assert sorted(read_table(spark, warehouse, "hired_employees").collect(), key=lambda r: r["id"]) == before
    republish.merge_employee_files(*args)
    assert read_table(spark, warehouse, "hired_employees").count() > len(before)
    assert new_release(spark, warehouse).endswith("00000003")


def test_clean_tables_equal_one_at_a_time(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"

    def kept(table, name):
        first, out = {}, {}
        for r in sorted(sequential.read(f"{data_dir}/{table}.parquet"), key=lambda r: r["id"]):
            key = r["id"] if r[name] is None else " ".join(unicodedata.normalize("NFKC", r[name]).casefold().split())
            out[r["id"]] = first.setdefault(key, r["id"])
        return out

    d, j = kept("departments", "department"), kept("jobs", "job")
    seen, wanted = set(), []
    for r in sorted(sequential.read(f"{data_dir}/hired_employees.parquet"), key=lambda r: r["id"]):
        row = (r["name"], r["datetime"], d.get(r["department_id"], r["department_id"]), j.get(r["job_id"], r["job_id"]))
        reason = "no_datetime" if r["datetime"] is None else "no_department" if r["department_id"] not in d else \
            "no_job" if r["job_id"] not in j else "double_entry" if row[0] is not None and row in seen else None
        if reason is None:
            seen.add(row)
        wanted.append((r["id"], *row, reason))
    found = republish.publish_clean_tables(spark, data_dir, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == wanted
    assert read_table(spark, str(tmp_path), "hired_employees").count() == sum(r[-1] is None for r in wanted)
    assert read_table(spark, str(tmp_path), "departments").count() == len(set(d.values()))


def test_lineage_and_restored_tables_agree_with_the_replay(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    t = HiringData(spark, data_dir)
    counts = {name: n for name, (n, _, _) in sequential.replay(data_dir).items()}
    given = {r["id"] for r in t.hires.collect()}
    rows = replay.run_hire_lineage(spark, data_dir).collect()
    ids = {r["id"] for r in rows}
    assert len(ids) == len(rows) == counts["hired_employees"] - len(given) and not ids & given
    assert all(r["id"] == r["sent_id"] or r["sent_id"] is None and r["source"] == "csv" for r in rows)
    lines = {(r["file_name"], r["line_no"]): r["line"] for r in t.landing_lines.collect()}
    file = {r["request_id"]: r["file_name"] for r in t.load_requests.collect()}
    for r in rows:
        if r["source"] == "csv":
            values, _ = sequential.parse_line(lines[file[r["event_id"]], r["position"]], "hired_employees")
            assert tuple(values) == tuple(r)[3:4] + tuple(r)[5:]
    args = (spark, data_dir, str(tmp_path), t.load_requests, t.landing_files, t.landing_lines, t.batch_log)
    all_events = replay.restore_as_of(*args, "2030-01-01 00:00:00").groupBy("table_name").count().collect()
    assert dict(map(tuple, all_events)) == counts
    assert replay.restore_as_of(*args, "2000-01-01 00:00:00").where("id <> sent_id OR sent_id IS NULL").count() == 0
    assert read_table(spark, str(tmp_path), "hired_employees").count() == len(given)


def test_reports_read_one_year_and_loads_keep_the_layout(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    root = seeded(spark, data_dir, str(tmp_path), by_year=True)
    plan = reports.run_quarterly_hires(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hire_year" in plan
    assert reports.run_quarterly_hires(spark, root).collect() == reports.run_quarterly_hires(spark, data_dir).collect()
    t = HiringData(spark, data_dir)
    replay.replay_service_log(spark, root, t.load_requests, t.landing_files, t.landing_lines, t.batch_log)
    assert all(n.startswith(("hire_year=", "_", ".")) for n in os.listdir(current_path(spark, root, "hired_employees")))
    year = read_table(spark, root, "hired_employees").where(F.year("datetime") == 2021)
    assert hires_in_year(spark, root, 2021).count() == year.count() > 0
    both = replay.yearly_reports(spark, root).groupBy("report").count().collect()
    assert {r["report"] for r in both} == {"quarterly_hires", "departments_above_average"}


@pytest.mark.parametrize("claims_at_once", [1_000_000, 40, 0])
def test_admission_equals_one_at_a_time(spark, claims_at_once):
    # Made-up units: a chain in which each one shares a key with the next, and random ones.
    rng = random.Random(5)
    units = {i: {f"c{i}", f"c{i + 1}"} for i in range(30)} | {i: {f"k{rng.randrange(60)}" for _ in range(3)} for i in range(100, 160)}
    taken, wanted = set(), set()
    for unit, keys in sorted(units.items()):
        if not keys & taken:
            taken |= keys
            wanted.add(unit)
    candidates = spark.createDataFrame([(u, u) for u in units], "unit long, ord long")
    keys = spark.createDataFrame([(u, "id", k) for u, ks in units.items() for k in ks], "unit long, kind string, key string")
    assert {r["unit"] for r in admit_in_order(candidates, keys, claims_at_once).collect()} == wanted


def test_key_checks_give_the_clashing_keys_and_move_no_stored_rows(spark):
    # Made-up landing lines with a repeated id, a stored id, a repeated name and a stored name.
    schema = "request_id long, table_name string, file_name string"
    requests = spark.createDataFrame([(1, "hired_employees", "h"), (2, "jobs", "j"), (3, "departments", "d")], schema)
    lines = spark.createDataFrame(
        [("h", 1, "5,A,,,"), ("h", 2, "5,B,,,"), ("h", 3, "7,C,,,"), ("h", 4, ",D,,,"), ("j", 1, "1,Cook"), ("j", 2, "2,Cook"),
         ("j", 3, "3,"), ("d", 1, "1,Sales"), ("d", 2, "2,sales")], "file_name string, line_no long, line string")
    hires = spark.range(7, 100_000)
    found = loads.primary_key_check(lines, requests, hires)
    assert sorted(map(tuple, found.collect())) == [("h", 5, "repeated_in_file", 2), ("h", 7, "already_stored", 1)]
    names = loads.unique_name_check(
        lines, requests, spark.createDataFrame([(9, "Sales")], "id long, department string"),
        spark.createDataFrame([(9, "Pilot")], "id long, job string"))
    assert sorted(map(tuple, names.collect())) == [
        ("d", "departments", "Sales", "already_stored", 1), ("j", "jobs", "Cook", "repeated_in_file", 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    above = [line for line in plan[:plan.index("Range (7, 100000")].splitlines() if "Join" in line or "Exchange" in line]
    assert "BroadcastHashJoin" in above[-1]
