"""In-order admission of units (batches, file loads) that may claim the same keys.

A unit is admitted when none of its keys is already stored and none was
claimed by an earlier admitted unit; a rejected unit claims nothing, so it
never blocks a later one. Sequentially that is one pass in order; here it runs
as a few distributed rounds:

1. Units whose keys no other candidate shares are admitted at once. In
   practice that is nearly all of them, and it costs one aggregation by key.
2. The rest (the contested units) go through rounds: a unit is admitted when
   it comes first among the undecided units on every one of its keys; units
   sharing a key with a unit admitted in the round are rejected. Every
   earlier unit sharing a key with an admitted unit was decided before it and
   rejected, so each round decides exactly as the sequential pass would.

Rounds grow with the longest chain of conflicting units. Once the contested claims
left are few enough for one task, they are decided in one ordered pass instead, so a
long chain of resent batches takes no more jobs than a short one.
Each round's remaining work is checkpointed to keep the plan short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewise.operators.lineage import cut_lineage
from hirewise.operators.partitioning import by_size


#: Claims (a unit's keys, counted one by one) that one task decides in order.
CLAIMS_AT_ONCE = 1_000_000


def _first_come(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units whose keys no admitted unit before them has; the units come in order."""
    taken: set[str] = set()
    for batch in batches:
        won = []
        for unit, keys in zip(batch.column("unit"), batch.column("keys").to_pylist()):
            if taken.isdisjoint(keys):
                taken.update(keys)
                won.append(unit)
        yield pa.RecordBatch.from_arrays([pa.array([u.as_py() for u in won], batch.column("unit").type)], ["unit"])


def _ordered_pass(claims: DataFrame) -> DataFrame:
    """(unit, ord) of the units in ``claims`` (unit, ord, kind, key) that one pass in order admits."""
    units = claims.groupBy("unit", "ord").agg(F.collect_list(F.concat("kind", F.lit(":"), "key")).alias("keys"))
    won = units.repartition(1).sortWithinPartitions("ord").select("unit", "keys").mapInArrow(
        _first_come, f"unit {claims.schema['unit'].dataType.simpleString()}")
    return claims.select("unit", "ord").distinct().join(won, "unit", "left_semi")


def admit_in_order(candidates: DataFrame, keys: DataFrame, claims_at_once: int = CLAIMS_AT_ONCE) -> DataFrame:
    """Units admitted in order among ``candidates``.

    ``candidates``: (unit, ord) for units that passed every check of their own
    and clash with no stored key; ``ord`` is any orderable column (a struct of
    time and id works). ``keys``: (unit, kind, key), the keys a unit would
    claim; a unit lists each of its keys once. Returns (unit, ord) of admitted
    units.
    """
    edges = keys.join(candidates, "unit", "inner").select("unit", "ord", "kind", "key")
    sharing = edges.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("_claims"))
    contested_keys = sharing.where(F.col("_claims") > 1).select("kind", "key")
    remaining = cut_lineage(edges.join(contested_keys, ["kind", "key"], "left_semi"))
    contested_units = remaining.select("unit").distinct()
    admitted = candidates.join(contested_units, "unit", "left_anti").select("unit", "ord")
    while (left := remaining.count()) > claims_at_once:  # each round decides at least the first unit
        first_on_key = remaining.groupBy("kind", "key").agg(F.min("ord").alias("_first"))
        verdict = (
            remaining.join(first_on_key, ["kind", "key"], "inner")
            .groupBy("unit")
            .agg(F.bool_and(F.col("ord") == F.col("_first")).alias("_wins"))
        )
        won_keys = remaining.join(verdict.where("_wins"), "unit", "left_semi").select("kind", "key")
        blocked = remaining.join(won_keys, ["kind", "key"], "left_semi").select("unit").distinct()
        # One checkpoint per round: every remaining edge, marked won / blocked.
        state = cut_lineage(
            remaining.join(verdict, "unit", "inner").join(blocked.withColumn("_blocked", F.lit(True)), "unit", "left")
        )
        admitted = admitted.unionByName(state.where("_wins").select("unit", "ord").distinct())
        remaining = state.where(~F.col("_wins") & F.col("_blocked").isNull()).select("unit", "ord", "kind", "key")
    return admitted.unionByName(_ordered_pass(remaining)) if left else admitted


def clashes_with_admitted(keys: DataFrame, units: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per unit, whether an id or a name of it was claimed by an earlier admitted unit.

    Keys of admitted units are disjoint, so each key maps to at most one
    admitted unit and the join fans out by at most one row per key.
    Returns (unit, _earlier_id, _earlier_name) for units with a clash.
    """
    admitted_keys = keys.join(admitted.select("unit", F.col("ord").alias("_owner_ord")), "unit", "inner").select(
        "kind", "key", "_owner_ord"
    )
    mine = keys.join(units, "unit", "inner")
    return (
        mine.join(admitted_keys, ["kind", "key"], "inner")
        .where(F.col("_owner_ord") < F.col("ord"))
        .groupBy("unit")
        .agg(
            F.bool_or(F.col("kind") == "id").alias("_earlier_id"),
            F.bool_or(F.col("kind") == "name").alias("_earlier_name"),
        )
    )


def decide_units(units: DataFrame, keys: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """First failing rule of every unit, or NULL for admitted units.

    ``units``: (unit, ord, pre, late) where ``pre`` is the unit's first failure
    among the checks that come before the id check (NULL if none) and
    ``late`` its failure among checks that come after the id check but before
    the name check (NULL if none). ``keys``: (unit, kind, key) with kind 'id'
    or 'name', for units whose ``pre`` is NULL. ``stored_keys``: (kind, key).

    The rule is ``pre``, else 'id_exists' when an id is stored or claimed by
    an earlier admitted unit, else ``late``, else 'name_exists' likewise for
    names, else NULL (admitted).
    """
    # The keys are written first, as several steps read them. With their size known, Spark sends a small
    # load's keys to the stored rows instead of moving those; otherwise no task's share grows with the tables.
    keys = cut_lineage(keys)
    size = keys.count() + stored_keys.count()
    claimed = cut_lineage(by_size(keys, size, "key", "kind").groupBy("key", "kind").agg(F.count(F.lit(1)).alias("_claims")))
    # Joined on the key first: rows are sorted by it, and nearly all are of one kind.
    held = cut_lineage(stored_keys.join(by_size(claimed, size, "key", "kind"), ["key", "kind"]).select("kind", "key"))
    # Only keys that are stored or claimed again can decide anything; the steps below read no others.
    disputed = claimed.where(F.col("_claims") > 1).select("kind", "key").unionByName(held)
    keys = cut_lineage(keys.join(disputed, ["key", "kind"], "left_semi").select("unit", "kind", "key"))
    stored_clash = keys.join(held, ["key", "kind"], "left_semi").groupBy("unit").agg(
        F.bool_or(F.col("kind") == "id").alias("_stored_id"),
        F.bool_or(F.col("kind") == "name").alias("_stored_name"),
    )
    candidates = (
        units.where(F.col("pre").isNull() & F.col("late").isNull())
        .join(stored_clash, "unit", "left_anti")
        .select("unit", "ord")
    )
    admitted = cut_lineage(admit_in_order(candidates, keys))
    earlier = clashes_with_admitted(keys, units.select("unit", "ord"), admitted)
    labelled = units.join(stored_clash, "unit", "left").join(earlier, "unit", "left")
    rule = F.coalesce(
        F.col("pre"),
        F.when(F.col("_stored_id") | F.col("_earlier_id"), "id_exists"),
        F.col("late"),
        F.when(F.col("_stored_name") | F.col("_earlier_name"), "name_exists"),
    )
    return labelled.select("unit", rule.alias("rule"))
