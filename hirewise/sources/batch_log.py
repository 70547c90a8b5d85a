"""The JSON batch request log as a table of batches and of their records.

Each log row is one call: ``(batch_id, route, received_at, body)``, where the
body is meant to be a JSON array of records for one stored table. Bodies are
parsed into Spark's VARIANT type, so JSON typing (string vs number, null vs
missing) survives for validation instead of being coerced away by a schema.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.operators.lineage import cut_lineage
from hirewise.operators.partitioning import by_key
from hirewise.functions.values import json_integer, json_kind, json_timestamp

# Record fields by route, with the stored type each must coerce to.
ROUTE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "departments": [("id", "integer"), ("department", "string")],
    "jobs": [("id", "integer"), ("job", "string")],
    "employees": [
        ("id", "integer"),
        ("name", "string"),
        ("datetime", "timestamp"),
        ("department_id", "integer"),
        ("job_id", "integer"),
    ],
}
# Stored table each route appends to.
ROUTE_TABLE = {"departments": "departments", "jobs": "jobs", "employees": "hired_employees"}
# Column holding the unique name of a dimension route.
ROUTE_NAME_FIELD = {"departments": "department", "jobs": "job"}


def allow_duplicate_json_keys(spark) -> None:
    """Let objects repeat a member name (the last one wins) instead of failing the whole body."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def distinct_batches(log: DataFrame, *more: str) -> DataFrame:
    """One row per batch_id (and values of ``more`` columns); the log may hold a call twice as identical rows."""
    rows = log.select("batch_id", "route", "received_at", "body")
    return by_key(rows, "batch_id").dropDuplicates(["batch_id", *more])


def parse_bodies(batches: DataFrame) -> DataFrame:
    """Adds ``_array`` (the body as array<variant>, NULL unless a JSON array), ``records``
    (its length) and ``shape`` ('not_json', 'not_array' or NULL)."""
    allow_duplicate_json_keys(batches.sparkSession)
    parsed = batches.withColumn("_json", F.try_parse_json("body"))
    arr = F.expr("try_cast(_json AS array<variant>)")
    return (
        parsed.withColumn("_array", arr)
        .withColumn("records", F.size("_array").cast("int"))
        .withColumn("records", F.when(F.col("_array").isNotNull(), F.col("records")))
        .withColumn(
            "shape",
            F.when(F.col("_json").isNull(), "not_json").when(F.col("_array").isNull(), "not_array"),
        )
        .drop("_json")
    )


def parse_log(log: DataFrame) -> DataFrame:
    """Each route's distinct batches with their parsed bodies, written so that a route is read alone.

    ``route`` is NULL for batches of unknown routes. For jobs that read the bodies several times.
    """
    known = log.withColumn("route", F.when(F.col("route").isin(list(ROUTE_FIELDS)), F.col("route")))
    return cut_lineage(parse_bodies(distinct_batches(known, "route")).drop("body"), by="route")


def size_rule(records: Column, lo: int, hi: int) -> Column:
    return F.when((records < lo) | (records > hi), "size")


def elements(parsed: DataFrame) -> DataFrame:
    """One row per array element: batch columns plus ``pos`` (0-based), ``el`` and ``kind``."""
    return (
        parsed.where(F.col("_array").isNotNull())
        .select("batch_id", "route", "received_at", F.posexplode("_array").alias("pos", "el"))
        .withColumn("pos", F.col("pos").cast("int"))
        .withColumn("kind", json_kind(F.col("el")))
    )


def field_value(el: Column, field: str) -> Column:
    return F.try_variant_get(el, f"$.{field}", "variant")


def _typed_value(v: Column, k: Column, typ: str) -> Column:
    if typ == "integer":
        return json_integer(v, k)
    if typ == "string":
        return F.when(k == "string", F.try_variant_get(v, "$", "string"))
    return json_timestamp(v, k)


_BAD = {"integer": "not_integer", "string": "not_string", "timestamp": "not_timestamp"}


def typed_elements(el: DataFrame, route: str, keep: list[str]) -> DataFrame:
    """Elements of one route with their typed fields and ``violations``.

    Staged projections (field variants, then their JSON kinds, then typed
    values and rules) keep every generated expression small.
    ``violations`` is array<struct<field, rule>>, empty for a valid record.
    """
    fields = ROUTE_FIELDS[route]
    staged = el.select(*keep, "kind", *[field_value(F.col("el"), f).alias(f"_v_{f}") for f, _ in fields])
    staged = staged.select(
        *keep, "kind",
        *[F.col(f"_v_{f}") for f, _ in fields],
        *[json_kind(F.col(f"_v_{f}")).alias(f"_k_{f}") for f, _ in fields],
    )
    staged = staged.select(
        *keep, "kind",
        *[F.col(f"_v_{f}") for f, _ in fields],
        *[F.col(f"_k_{f}") for f, _ in fields],
        *[_typed_value(F.col(f"_v_{f}"), F.col(f"_k_{f}"), t).alias(f) for f, t in fields],
    )
    checks = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.when(F.col(f"_v_{f}").isNull(), "missing")
            .when(F.col(f"_k_{f}") == "null", "null")
            .when(F.col(f).isNull(), _BAD[t])
            .alias("rule"),
        )
        for f, t in fields
    ])
    not_object = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("not_object").alias("rule")))
    # A field breaks a rule exactly when it has no typed value, so most records need no list to be searched.
    complete = reduce(and_, [F.col(f).isNotNull() for f, _ in fields])
    violations = (
        F.when(F.col("kind") != "object", not_object)
        .when(complete, F.array().cast("array<struct<field: string, rule: string>>"))
        .otherwise(F.filter(checks, lambda c: c["rule"].isNotNull()))
    )
    return staged.select(*keep, "kind", *[f for f, _ in fields], violations.alias("violations"))
