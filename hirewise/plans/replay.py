"""Replaying the service's history: CSV loads and JSON batches interleaved in time order.

Every load request (at ``requested_at``) and every distinct batch (at
``received_at``) is an event; ties put loads first, then order by request or
batch id. Each event is decided against the tables as all earlier events of
either kind left them. Tables do not interact, so each table's events are one
set of units for :func:`hirewise.operators.admission.decide_units`. NULL CSV
ids are numbered above every id stored, parsed from any landing file or sent
in any batch, so they never clash.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.admission import decide_units
from hirewise.operators.ledger import AppendLedger
from hirewise.operators.lineage import cut_lineage, pin_utc
from hirewise.plans.batches import route_units
from hirewise.functions.values import json_integer, json_kind
from hirewise.plans.loads import KNOWN_TABLES, NAME_COLUMN, LandingRows, table_units
from hirewise.plans.reports import departments_above_average, quarterly_hires
from hirewise.sources.batch_log import ROUTE_FIELDS, ROUTE_TABLE, elements, field_value, parse_log
from hirewise.sources.landing import line_ids
from hirewise.sources.storage import new_release, publish
from hirewise.sources.tables import STORED_TABLES, HiringData, hires_in_year, read_table

TABLE_ROUTE = {table: route for route, table in ROUTE_TABLE.items()}


def largest_id(lines: DataFrame, batches: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """One row: the largest ``id`` stored, in any landing file or in any body of the parsed ``batches``, whatever became of it."""
    records = elements(batches).select(field_value(F.col("el"), "id").alias("v"))
    ids = line_ids(lines).unionByName(records.select(json_integer(F.col("v"), json_kind(F.col("v"))).cast("long").alias("id")))
    for table in stored.values():
        ids = ids.unionByName(table.select(F.col("id").cast("long").alias("id")))
    return cut_lineage(ids.agg(F.max("id").alias("id")))


def decide_history(
    requests: DataFrame, landing_files: DataFrame, lines: DataFrame, batches: DataFrame, stored: dict[str, DataFrame],
    ceiling: DataFrame, tables: Iterable[str] = KNOWN_TABLES,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Decisions of every event and the rows that each of ``tables`` receives; ``batches`` come from :func:`parse_log`.

    decisions: table_name, event ('load' or 'batch'), event_id, accepted, inserted.
    rows: the table's columns, after where each row came from: source ('csv' or
    'batch'), event_id, position (line number, or place in the batch from 0) and
    sent_id (the id as sent, NULL for CSV rows without one).
    CSV rows without an id are numbered above ``ceiling``, the one row of :func:`largest_id`.
    """
    pin_utc(requests.sparkSession)
    landing = LandingRows(lines)
    decisions, rows = None, {}
    for t in tables:
        tu = table_units(requests, landing_files, landing, stored[t], t)
        bu = route_units(batches, stored[t], TABLE_ROUTE[t])
        load_units = tu.units.select(
            F.concat(F.lit("L"), F.col("request_id").cast("string")).alias("unit"),
            F.struct(F.col("requested_at").alias("at"), F.lit(0).alias("kind"), F.col("request_id").alias("id")).alias(
                "ord"
            ),
            "pre",
            F.lit(None).cast("string").alias("late"),
            F.lit("load").alias("event"),
            F.col("request_id").alias("event_id"),
            F.col("rows").cast("long").alias("size"),
        )
        batch_events = bu.units.select(
            F.concat(F.lit("B"), F.col("batch_id").cast("string")).alias("unit"),
            F.struct(F.col("received_at").alias("at"), F.lit(1).alias("kind"), F.col("batch_id").alias("id")).alias(
                "ord"
            ),
            "pre",
            "late",
            F.lit("batch").alias("event"),
            F.col("batch_id").alias("event_id"),
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("size"),
        )
        units = load_units.unionByName(batch_events)
        keys = tu.keys.select(
            F.concat(F.lit("L"), F.col("request_id").cast("string")).alias("unit"), "kind", "key"
        ).unionByName(bu.keys.select(F.concat(F.lit("B"), F.col("batch_id").cast("string")).alias("unit"), "kind", "key"))
        decided = decide_units(units.select("unit", "ord", "pre", "late"), keys, tu.stored_keys)
        d = cut_lineage(
            units.join(decided, "unit", "inner").select(
                F.lit(t).alias("table_name"),
                "event",
                "event_id",
                F.col("rule").isNull().alias("accepted"),
                F.when(F.col("rule").isNull(), F.col("size")).otherwise(F.lit(0)).alias("inserted"),
            )
        )
        decisions = d if decisions is None else decisions.unionByName(d)
        columns = STORED_TABLES[t].columns
        loaded = d.where(F.col("accepted") & (F.col("event") == "load")).select(F.col("event_id").alias("request_id"))
        load_files = tu.units.join(loaded, "request_id", "left_semi").select("request_id", "file_name")
        accepted_batches = d.where(F.col("accepted") & (F.col("event") == "batch")).select(
            F.col("event_id").alias("batch_id")
        )
        rows[t] = (
            tu.rows_of(load_files, ceiling).select(
                F.lit("csv").alias("source"), F.col("request_id").alias("event_id"), F.col("line_no").alias("position"),
                "sent_id", *columns)
            .unionByName(bu.typed.join(accepted_batches, "batch_id", "left_semi").select(
                F.lit("batch").alias("source"), F.col("batch_id").alias("event_id"), F.col("pos").cast("long").alias("position"),
                F.col("id").alias("sent_id"), *columns))
        )
    return decisions, rows


def replay_service_log(
    spark: SparkSession,
    warehouse: str,
    requests: DataFrame,
    landing_files: DataFrame,
    lines: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Replay the history onto the warehouse tables, each event exactly once.

    A later call applies the events that were added since, after all earlier ones.
    Returns per table: row_count afterwards, loads (requests loaded into it)
    and batches (batches accepted into it).
    """
    ledger = AppendLedger(spark, warehouse, "replay")
    ledger.recover()
    done = ledger.decisions()
    new_requests, new_log = requests.where(F.col("table_name").isin(KNOWN_TABLES)), log.where(F.col("route").isin(list(ROUTE_FIELDS)))
    if done is not None:
        decided = {e: done.where(F.col("event") == e).select("event_id") for e in ("load", "batch")}
        new_requests = new_requests.join(decided["load"], F.col("request_id") == F.col("event_id"), "left_anti")
        new_log = new_log.join(decided["batch"], F.col("batch_id") == F.col("event_id"), "left_anti")
    if done is None or not (new_requests.isEmpty() and new_log.isEmpty()):
        stored = {t: read_table(spark, warehouse, t) for t in KNOWN_TABLES}
        batches = parse_log(log)
        ceiling = largest_id(lines, batches, stored)
        if done is not None:
            batches = batches.join(decided["batch"], F.col("batch_id") == F.col("event_id"), "left_anti")
        decisions, rows = decide_history(new_requests, landing_files, lines, batches, stored, ceiling)
        ledger.commit(decisions, {t: rows[t].select(*STORED_TABLES[t].columns) for t in rows})
        done = ledger.decisions()
    tallies = done.groupBy("table_name").agg(
        F.count_if(F.col("accepted") & (F.col("event") == "load")).alias("loads"),
        F.count_if(F.col("accepted") & (F.col("event") == "batch")).alias("batches"),
    )
    counts = None
    for t in KNOWN_TABLES:
        c = read_table(spark, warehouse, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(tallies, "table_name", "left").select(
        "table_name",
        "row_count",
        F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
    )


def hire_lineage(
    requests: DataFrame, landing_files: DataFrame, lines: DataFrame, log: DataFrame, stored: dict[str, DataFrame]
) -> DataFrame:
    """Every hire that the history adds to the stored ones, with the CSV line or batch record it came from."""
    batches = parse_log(log)
    ceiling = largest_id(lines, batches, stored)
    _, rows = decide_history(requests, landing_files, lines, batches, stored, ceiling, ["hired_employees"])
    return rows["hired_employees"]


def restore_as_of(
    spark: SparkSession, backup: str, target: str, requests: DataFrame, landing_files: DataFrame, lines: DataFrame,
    log: DataFrame, as_of: str,
) -> DataFrame:
    """Write to ``target`` the tables in ``backup`` with all events up to ``as_of`` applied.

    ``as_of`` is a UTC time. The three restored tables become visible together;
    ``backup`` stays as it is. Returns their rows: table_name, sent_id (NULL for
    CSV rows that had no id), id, name, datetime, department_id, job_id.
    """
    pin_utc(spark)
    moment = F.lit(as_of).cast("timestamp")
    stored = {t: read_table(spark, backup, t) for t in KNOWN_TABLES}
    batches = parse_log(log)
    ceiling = largest_id(lines, batches, stored)
    _, added = decide_history(requests.where(F.col("requested_at") <= moment), landing_files, lines,
                              batches.where(F.col("received_at") <= moment), stored, ceiling)
    release = new_release(spark, target)
    out = None
    for t in KNOWN_TABLES:
        columns = STORED_TABLES[t].columns
        rows = stored[t].withColumn("sent_id", F.col("id")).unionByName(added[t].select("sent_id", *columns))
        path = f"{release}/{t}.parquet"
        rows.write.parquet(path)
        part = spark.read.schema(rows.schema).parquet(path).withColumnRenamed(NAME_COLUMN.get(t, "name"), "name").withColumn(
            "table_name", F.lit(t))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    publish(spark, release)
    return out.select("table_name", "sent_id", "id", "name", *(
        F.col(f.name).cast(f.dataType) for f in STORED_TABLES["hired_employees"].schema.fields[2:]))


def yearly_reports(spark: SparkSession, warehouse: str, year: int = 2021) -> DataFrame:
    """Both yearly reports over a warehouse, as one table; of a fact laid out by year only that year's files are read.

    ``report`` names the report; columns that it lacks are NULL.
    """
    hires = hires_in_year(spark, warehouse, year)
    departments, jobs = (read_table(spark, warehouse, t) for t in ("departments", "jobs"))
    return quarterly_hires(hires, departments, jobs, year).withColumn("report", F.lit("quarterly_hires")).unionByName(
        departments_above_average(hires, departments, year).withColumn("report", F.lit("departments_above_average")),
        allowMissingColumns=True).select("report", "id", "department", "job", "Q1", "Q2", "Q3", "Q4", "hired")


def replay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, loads and batches per table that a replay would give, without writing."""
    t = HiringData(spark, root)
    stored = {name: t.table(name) for name in KNOWN_TABLES}
    batches = parse_log(t.batch_log)
    ceiling = largest_id(t.landing_lines, batches, stored)
    decisions, _ = decide_history(t.load_requests, t.landing_files, t.landing_lines, batches, stored, ceiling)
    tallies = decisions.groupBy("table_name").agg(
        F.sum("inserted").alias("inserted"),
        F.count_if(F.col("accepted") & (F.col("event") == "load")).alias("loads"),
        F.count_if(F.col("accepted") & (F.col("event") == "batch")).alias("batches"),
    )
    given = None
    for name in KNOWN_TABLES:
        c = stored[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        given = c if given is None else given.unionByName(c)
    return given.join(tallies, "table_name", "left").select(
        "table_name",
        (F.col("n") + F.coalesce("inserted", F.lit(0))).cast("long").alias("row_count"),
        F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
    )


def run_hire_lineage(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    stored = {name: t.table(name) for name in KNOWN_TABLES}
    return hire_lineage(t.load_requests, t.landing_files, t.landing_lines, t.batch_log, stored)
