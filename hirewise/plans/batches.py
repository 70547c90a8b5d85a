"""JSON batch calls: parsing, validation, admission and appending.

A batch is accepted or rejected as a whole. Within a route, batches are taken
in ``received_at`` order (ties by ``batch_id``) and each one is checked against
the stored table plus the records of earlier accepted batches, so a rejected
batch never blocks a later one. The rule reported is the first failure of:

    not_json, not_array, size, invalid_record, repeated_id, id_exists,
    repeated_name, name_exists

The checks of a batch on its own run as one aggregation per batch (a batch
holds at most ``hi`` records once the size rule has passed, so its id lists
are bounded); clashes with stored keys are semi joins; clashes between
batches go through :func:`hirewise.operators.admission.admit_in_order`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.functions.calendar import in_year
from hirewise.operators.admission import decide_units
from hirewise.operators.lineage import cut_lineage, pin_utc
from hirewise.operators.ledger import AppendLedger
from hirewise.plans.reports import quarterly_hires
from hirewise.sources.batch_log import (
    ROUTE_FIELDS,
    ROUTE_NAME_FIELD,
    ROUTE_TABLE,
    distinct_batches,
    elements,
    parse_bodies,
    size_rule,
    typed_elements,
)
from hirewise.sources.tables import STORED_TABLES, HiringData, read_table

BATCH_LO = 1
BATCH_HI = 1000


def batch_records(log: DataFrame) -> DataFrame:
    """One row per element of each distinct batch whose body is a JSON array."""
    el = elements(parse_bodies(distinct_batches(log)))
    keys = F.when(
        F.col("kind") == "object",
        F.array_sort(F.map_keys(F.expr("try_cast(el AS map<string, variant>)"))),
    )
    return el.select("batch_id", "route", "pos", "kind", keys.alias("keys"))


def validate_batch_records(log: DataFrame) -> DataFrame:
    """Every field-level violation of elements of known routes: (batch_id, route, pos, field, rule)."""
    out = None
    for route in ROUTE_FIELDS:
        el = elements(parse_bodies(distinct_batches(log.where(F.col("route") == route))))
        part = typed_elements(el, route, ["batch_id", "route", "pos"]).select(
            "batch_id", "route", "pos", F.inline("violations")
        )
        out = part if out is None else out.unionByName(part)
    return out.select("batch_id", "route", "pos", "field", "rule")


def duplicate_batch_bodies(log: DataFrame) -> DataFrame:
    """Batches that send a body again that an earlier batch sent to the same route, with the first such batch.

    Bodies compare as text, by their SHA-256 digests, so only digests are moved.
    """
    sent = log.select("batch_id", "route", "received_at", F.sha2("body", 256).alias("digest")).dropDuplicates(["batch_id"])
    first = sent.groupBy("route", "digest").agg(
        F.min(F.struct("received_at", "batch_id"))["batch_id"].alias("first_batch_id"))
    return sent.join(first, ["route", "digest"]).where("batch_id <> first_batch_id").select(
        "batch_id", "route", "first_batch_id")


def batch_size_check(log: DataFrame, lo: int = BATCH_LO, hi: int = BATCH_HI) -> DataFrame:
    """Batches whose body is not a JSON array of lo..hi records, with the rule broken."""
    parsed = parse_bodies(distinct_batches(log))
    rule = F.coalesce(
        F.col("shape"),
        F.when(F.col("records") < lo, "too_small").when(F.col("records") > hi, "too_large"),
    )
    return parsed.select("batch_id", "route", rule.alias("rule"), "records").where(F.col("rule").isNotNull())


@dataclass
class RouteUnits:
    """A route's batches prepared for deciding."""

    units: DataFrame  # batch_id, route, received_at, records, pre, late
    typed: DataFrame  # batch_id, pos, bad, then the stored table's columns
    keys: DataFrame  # batch_id, kind, key (for batches that pass the checks before id_exists)
    stored_keys: DataFrame  # kind, key


@dataclass
class RouteDecision:
    """Decisions of one route and the records its accepted batches insert."""

    decisions: DataFrame  # batch_id, route, received_at, accepted, rule, records, inserted
    inserted_rows: DataFrame  # batch_id, pos, then the stored table's columns


def key_structs(id_col: str, name_col: str | None):
    parts = [F.struct(F.lit("id").alias("kind"), F.col(id_col).cast("string").alias("key"))]
    if name_col:
        parts.append(F.struct(F.lit("name").alias("kind"), F.col(name_col).alias("key")))
    return F.array(*parts)


def stored_key_table(stored: DataFrame, name_col: str | None) -> DataFrame:
    keys = stored.select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("key"))
    if name_col:
        keys = keys.unionByName(
            stored.where(F.col(name_col).isNotNull()).select(F.lit("name").alias("kind"), F.col(name_col).alias("key"))
        )
    return keys


def route_units(log: DataFrame, stored: DataFrame, route: str, lo: int = BATCH_LO, hi: int = BATCH_HI) -> RouteUnits:
    """Checks of each batch on its own, its typed records and the keys it would claim.

    ``log`` is a batch log, or what :func:`hirewise.sources.batch_log.parse_log` made of one.
    """
    name_field = ROUTE_NAME_FIELD.get(route)
    batches = log.where(F.col("route") == route)
    if "body" in log.columns:
        # Copies of a batch are identical rows, so filtering by route before dropping copies is safe.
        # Written with the parsed arrays: a filter on a parsed column would otherwise parse each body again.
        batches = cut_lineage(parse_bodies(distinct_batches(batches)).drop("body"))
    batches = batches.withColumn("pre", F.coalesce(F.col("shape"), size_rule(F.col("records"), lo, hi)))
    # Elements of well-formed batches only: each batch holds at most `hi` records.
    el = elements(batches.where(F.col("pre").isNull()))
    columns = STORED_TABLES[ROUTE_TABLE[route]].columns
    typed = cut_lineage(
        typed_elements(el, route, ["batch_id", "pos"]).select(
            "batch_id", "pos", (F.size("violations") > 0).alias("bad"),
            *[F.col(f).alias(c) for (f, _), c in zip(ROUTE_FIELDS[route], columns)],
        )
    )
    # A batch that passed the size rule holds at most `hi` records, so gathering
    # its ids (and names) into one list per batch is bounded and needs a single
    # aggregation, where count_distinct would add an expand and a second one.
    name_aggs = (
        [F.count(F.col(name_field)).alias("n_names"),
         F.size(F.array_distinct(F.collect_list(name_field))).alias("n_distinct_names")]
        if name_field
        else []
    )
    per_batch = typed.groupBy("batch_id").agg(
        F.bool_or("bad").alias("invalid"),
        F.count(F.lit(1)).alias("n"),
        F.size(F.array_distinct(F.collect_list("id"))).alias("n_ids"),
        *name_aggs,
    )
    late = F.when(F.col("n_names") > F.col("n_distinct_names"), "repeated_name") if name_field else F.lit(None)
    units = cut_lineage(
        batches.join(per_batch, "batch_id", "left")
        .withColumn(
            "pre",
            F.coalesce(
                F.col("pre"),
                F.when(F.col("invalid"), "invalid_record"),
                F.when(F.col("n_ids") < F.col("n"), "repeated_id"),
            ),
        )
        .withColumn("late", late.cast("string"))
        .select("batch_id", "route", "received_at", "records", "pre", "late")
    )
    clean = units.where(F.col("pre").isNull()).select("batch_id")
    keys = (
        typed.join(clean, "batch_id", "left_semi")
        .select("batch_id", F.inline(key_structs("id", name_field)))
        .where(F.col("key").isNotNull())
    )
    return RouteUnits(units, typed, keys, stored_key_table(stored, name_field))


def decide_route(log: DataFrame, stored: DataFrame, route: str, lo: int = BATCH_LO, hi: int = BATCH_HI) -> RouteDecision:
    """Decide every distinct batch of one route against ``stored`` and earlier accepted batches."""
    ru = route_units(log, stored, route, lo, hi)
    units = ru.units.select(
        F.col("batch_id").alias("unit"), F.struct("received_at", "batch_id").alias("ord"), "pre", "late"
    )
    keys = ru.keys.withColumnRenamed("batch_id", "unit")
    decided = decide_units(units, keys, ru.stored_keys).withColumnRenamed("unit", "batch_id")
    decisions = ru.units.join(decided, "batch_id", "inner").select(
        "batch_id",
        "route",
        "received_at",
        F.col("rule").isNull().alias("accepted"),
        "rule",
        "records",
        F.when(F.col("rule").isNull(), F.col("records")).otherwise(F.lit(0)).cast("long").alias("inserted"),
    )
    decisions = cut_lineage(decisions)
    columns = STORED_TABLES[ROUTE_TABLE[route]].columns
    accepted = decisions.where("accepted").select("batch_id")
    inserted_rows = ru.typed.join(accepted, "batch_id", "left_semi").select("batch_id", "pos", *columns)
    return RouteDecision(decisions, inserted_rows)


def _append_columns(decisions: DataFrame) -> DataFrame:
    return decisions.select("batch_id", "accepted", "rule", "records", "inserted")


def batch_admission(log: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> DataFrame:
    """Acceptance of every distinct logged batch of every route, without writing."""
    stored = {"departments": departments, "jobs": jobs, "employees": hires}
    parts = [decide_route(log, stored[r], r).decisions for r in ROUTE_FIELDS]
    unknown = (
        distinct_batches(log)
        .where(~F.col("route").isin(list(ROUTE_FIELDS)) | F.col("route").isNull())
        .select("batch_id", "route", F.lit(False).alias("accepted"), F.lit("unknown_route").alias("rule"))
    )
    out = unknown
    for p in parts:
        out = out.unionByName(p.select("batch_id", "route", "accepted", "rule"))
    return out


def batch_rejection_summary(log: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> DataFrame:
    """Batches and records per route and outcome ('accepted' or the rejection rule)."""
    decisions = batch_admission(log, departments, jobs, hires)
    sizes = parse_bodies(distinct_batches(log)).select("batch_id", F.coalesce("records", F.lit(0)).alias("n"))
    return (
        decisions.join(sizes, "batch_id", "inner")
        .groupBy("route", F.coalesce("rule", F.lit("accepted")).alias("rule"))
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("n").cast("long").alias("records"))
    )


def accepted_employee_records(log: DataFrame, hires: DataFrame) -> DataFrame:
    """Records inserted by accepted employee batches, with their batch and its receipt time."""
    d = decide_route(log, hires, "employees")
    received = d.decisions.select("batch_id", "received_at")
    return d.inserted_rows.join(received, "batch_id", "inner")


def late_batch_records(log: DataFrame, hires: DataFrame, lag_days: int = 90) -> DataFrame:
    """Accepted employee records whose hire time is more than ``lag_days`` before the batch arrived."""
    pin_utc(log.sparkSession)
    rows = accepted_employee_records(log, hires)
    received_wall = F.col("received_at").cast("timestamp_ntz")
    lag = F.timestamp_diff("MICROSECOND", F.col("datetime"), received_wall)
    day = 86_400 * 1_000_000
    return (
        rows.withColumn("_lag", lag)
        .where(F.col("_lag") > F.lit(lag_days * day))
        .select("batch_id", "id", "datetime", "received_at",
                F.floor(F.col("_lag") / F.lit(day)).cast("int").alias("lag_days"))
    )


def quarterly_hires_after_batches(
    log: DataFrame, hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """The quarterly report over the stored fact plus every record of accepted employee batches."""
    added = accepted_employee_records(log, hires).where(in_year("datetime", year))
    columns = STORED_TABLES["hired_employees"].columns
    return quarterly_hires(hires.select(*columns).unionByName(added.select(*columns)), departments, jobs, year)


def batch_size_percentiles(log: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per route, the count of array bodies and approximate p50/p90/p99 of their record counts."""
    parsed = parse_bodies(distinct_batches(log)).where(F.col("records").isNotNull())
    p = F.percentile_approx("records", [0.5, 0.9, 0.99], accuracy)
    return parsed.groupBy("route").agg(F.count(F.lit(1)).alias("batches"), p.alias("_p")).select(
        "route",
        "batches",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


def batch_arrivals_hourly(log: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> DataFrame:
    """Distinct batches, records and accepted batches per route in one-hour windows of receipt."""
    decided = batch_admission(log, departments, jobs, hires).select("batch_id", "accepted")
    parsed = parse_bodies(distinct_batches(log)).select(
        "batch_id", "route", "received_at", F.coalesce("records", F.lit(0)).alias("n")
    )
    return (
        parsed.join(decided, "batch_id", "inner")
        .groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "route")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("n").cast("long").alias("records"),
            F.count_if("accepted").alias("accepted"),
        )
    )


def batch_arrival_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of calls per route: a new session starts after more than ``gap_minutes`` of silence.

    ``session_window`` merges arrivals whose gap is below the window gap; a
    gap of exactly ``gap_minutes`` still joins the session, hence the extra
    microsecond on the window.
    """
    gap = f"{gap_minutes * 60_000_000 + 1} microseconds"
    return (
        log.select("batch_id", "route", "received_at").dropDuplicates(["batch_id"])
        .groupBy("route", F.session_window("received_at", gap).alias("s"))
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count(F.lit(1)).alias("batches"),
        )
        .select("route", "session_start", "session_end", "batches")
    )


# -- appending jobs ------------------------------------------------------------------


def append_batches(spark: SparkSession, warehouse: str, log: DataFrame, route: str) -> DataFrame:
    """Decide and append every not yet decided batch of one route to its warehouse table.

    Safe to rerun after a stop: decided batches are never decided again and
    their rows are appended exactly once (see :class:`AppendLedger`). Returns
    the decisions of every batch of the route, from this and earlier runs.
    """
    table = ROUTE_TABLE[route]
    ledger = AppendLedger(spark, warehouse, f"batches_{route}")
    ledger.recover()
    pending = ledger.undecided(log, "batch_id")
    if not pending.where(F.col("route") == route).isEmpty():
        stored = read_table(spark, warehouse, table)
        d = decide_route(pending, stored, route)
        ledger.commit(d.decisions, {table: d.inserted_rows.drop("batch_id", "pos")})
    done = ledger.decisions()
    if done is None:
        return decide_route(log.limit(0), read_table(spark, warehouse, table), route).decisions.select(
            "batch_id", "accepted", "rule", "records", "inserted"
        )
    return _append_columns(done)


# -- entry points over a data folder -------------------------------------------------


def run_batch_records(spark: SparkSession, root: str) -> DataFrame:
    return batch_records(HiringData(spark, root).batch_log)


def run_validate_batch_records(spark: SparkSession, root: str) -> DataFrame:
    return validate_batch_records(HiringData(spark, root).batch_log)


def run_duplicate_batch_bodies(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_batch_bodies(HiringData(spark, root).batch_log)


def run_batch_size_check(spark: SparkSession, root: str) -> DataFrame:
    return batch_size_check(HiringData(spark, root).batch_log)


def run_batch_admission(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return batch_admission(t.batch_log, t.departments, t.jobs, t.hires)


def run_batch_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return batch_rejection_summary(t.batch_log, t.departments, t.jobs, t.hires)


def run_late_batch_records(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return late_batch_records(t.batch_log, t.hires)


def run_quarterly_hires_after_batches(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    t = HiringData(spark, root)
    return quarterly_hires_after_batches(t.batch_log, t.hires, t.departments, t.jobs, year)


def run_batch_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return batch_size_percentiles(HiringData(spark, root).batch_log)


def run_batch_arrivals_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return batch_arrivals_hourly(t.batch_log, t.departments, t.jobs, t.hires)


def run_batch_arrival_sessions(spark: SparkSession, root: str) -> DataFrame:
    return batch_arrival_sessions(HiringData(spark, root).batch_log)
