"""Saving the sound records of rejected batches.

A batch is rejected as a whole, often for one bad record. Here the records of
rejected batches are taken one at a time, in the order of ``received_at``,
``batch_id`` and their place in the batch. Each is loaded if it is valid and
neither its id nor its name is in the table yet, records loaded before it
included. Batches of any size take part; bodies that are no JSON array have no
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.admission import decide_units
from hirewise.operators.ledger import AppendLedger
from hirewise.operators.lineage import cut_lineage
from hirewise.plans.batches import append_batches, key_structs, stored_key_table
from hirewise.sources.batch_log import (
    ROUTE_FIELDS,
    ROUTE_NAME_FIELD,
    ROUTE_TABLE,
    distinct_batches,
    elements,
    parse_bodies,
    typed_elements,
)
from hirewise.sources.tables import STORED_TABLES, read_table

LEFT_OUT = "left_out_records"


def judge_records(log: DataFrame, rejected: DataFrame, stored: DataFrame, route: str) -> DataFrame:
    """Every record of the ``rejected`` batches (batch_id) of one route, with its first ``reason`` to stay out or NULL.

    Returns batch_id, route, pos, reason, record (its JSON text) and the stored table's columns.
    """
    batches = distinct_batches(log.where(F.col("route") == route)).join(rejected.select("batch_id"), "batch_id", "left_semi")
    found = elements(parse_bodies(batches)).withColumn("record", F.to_json("el"))
    columns = STORED_TABLES[ROUTE_TABLE[route]].columns
    records = cut_lineage(typed_elements(found, route, ["batch_id", "received_at", "pos", "record"]).select(
        F.struct("batch_id", "pos").alias("unit"), F.struct("received_at", "batch_id", "pos").alias("ord"), "record",
        F.when(F.size("violations") > 0, "invalid_record").alias("pre"), F.lit(None).cast("string").alias("late"),
        *[F.col(field).alias(column) for (field, _), column in zip(ROUTE_FIELDS[route], columns)]))
    name = ROUTE_NAME_FIELD.get(route)
    keys = records.where("pre IS NULL").select("unit", F.inline(key_structs("id", name)))
    decided = decide_units(records.select("unit", "ord", "pre", "late"), keys, stored_key_table(stored, name))
    return records.join(decided, "unit").select(
        "unit.batch_id", F.lit(route).alias("route"), "unit.pos", F.col("rule").alias("reason"), "record", *columns)


def recover_rejected_batches(spark: SparkSession, warehouse: str, log: DataFrame) -> DataFrame:
    """Append all batches that can be accepted, then every record of the others that can stand alone.

    Safe to run again after a stop: each record is judged and appended once.
    Returns batch_id, route, pos, loaded and reason ('invalid_record', 'id_exists',
    'name_exists' or NULL) of every record of a rejected batch so far.
    """
    out = spark.createDataFrame([], "batch_id bigint, route string, pos int, loaded boolean, reason string")
    for route, table in ROUTE_TABLE.items():
        rejected = append_batches(spark, warehouse, log, route).where("NOT accepted")
        ledger = AppendLedger(spark, warehouse, f"recovered_{route}")
        pending = ledger.undecided(rejected.select("batch_id"), "batch_id")
        judged = cut_lineage(judge_records(log, pending, read_table(spark, warehouse, table), route))
        if not judged.isEmpty():
            sound = F.col("reason").isNull()
            ledger.commit(judged.select("batch_id", "route", "pos", sound.alias("loaded"), "reason"), {
                table: judged.where(sound).select(*STORED_TABLES[table].columns),
                LEFT_OUT: judged.where(~sound).select("batch_id", "route", "pos", "record", "reason"),
            })
        done = ledger.decisions()
        if done is not None:
            out = out.unionByName(done.select(*out.columns))
    return out


def left_out_records(spark: SparkSession, warehouse: str, route: str) -> DataFrame | None:
    """The records of one route that stayed out, as JSON text with their reason; None before the first recovery."""
    rows = AppendLedger(spark, warehouse, f"recovered_{route}").committed_rows(LEFT_OUT)
    return None if rows is None else rows.drop("run_id")
