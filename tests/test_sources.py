"""Catalog creation and the JDBC round trip."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from hirewise.sources.catalog import create_hiring_tables
from hirewise.sources.tables import HiringData, read_table, table_path
from hirewise.sources.yearly import read_by_year, write_by_year


def test_create_tables_keeps_rows_and_is_idempotent(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    read_table(spark, data_dir, "jobs").write.parquet(table_path(scratch_dir, "jobs"))
    db = f"h_{uuid.uuid4().hex[:8]}"
    first = sorted(tuple(r) for r in create_hiring_tables(spark, scratch_dir, db).collect())
    second = sorted(tuple(r) for r in create_hiring_tables(spark, scratch_dir, db).collect())
    assert first == second
    rows = {(r[0], r[2]): (r[3], r[4]) for r in first}
    assert rows[("jobs", "job")] == ("STRING", read_table(spark, data_dir, "jobs").count())
    assert rows[("departments", "id")] == ("BIGINT", 0)
    assert rows[("hired_employees", "datetime")] == ("TIMESTAMP_NTZ", 0)
    order = [r[2] for r in sorted(first) if r[0] == "hired_employees"]
    assert order == ["id", "name", "datetime", "department_id", "job_id"]


def test_yearly_layout_keeps_rows_and_prunes_files(spark, data_root, scratch_dir):
    hires = HiringData(spark, os.path.join(data_root, "odd")).hires
    path = os.path.join(scratch_dir, "by_year.parquet")
    write_by_year(hires, path)
    back = read_by_year(spark, path)
    assert back.drop("hire_year").exceptAll(hires).isEmpty() and back.count() == hires.count()
    assert back.where("not hire_year <=> year(datetime)").isEmpty()
    files = read_by_year(spark, path, 2021).select(F.input_file_name()).distinct().collect()
    assert files and all("hire_year=2021" in r[0] for r in files)
    plan = read_by_year(spark, path, 2021)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(hire_year" in plan
