"""The interleaved replay against a one-at-a-time Python replay."""

import os

import pytest

from hirewise.plans.replay import replay_counts, replay_service_log
from hirewise.sources.tables import HiringData, read_table, table_path
from tests.sequential import replay


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replay_counts_match_sequential_replay(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["table_name"]: (r["row_count"], r["loads"], r["batches"])
           for r in replay_counts(spark, data_dir).collect()}
    assert got == replay(data_dir)


def test_replay_writes_tables_once(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ("departments", "jobs", "hired_employees"):
        read_table(spark, data_dir, name).write.parquet(table_path(scratch_dir, name))
    t = HiringData(spark, data_dir)
    args = (t.load_requests, t.landing_files, t.landing_lines, t.batch_log)
    first = sorted(tuple(r) for r in replay_service_log(spark, scratch_dir, *args).collect())
    again = sorted(tuple(r) for r in replay_service_log(spark, scratch_dir, *args).collect())
    assert first == again
    assert {r[0]: r[1:] for r in first} == replay(data_dir)
    hires = read_table(spark, scratch_dir, "hired_employees")
    assert hires.select("id").distinct().count() == hires.count()
