"""Typed coercion of raw input values (JSON variants and CSV text) to stored types.

Every function returns a Column and stays inside Spark's generated code; none
of them raises on bad input, they return NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 style timestamps accepted on input: a date, optionally a time of day,
# optionally a zone suffix. JSON batches may have fractions of a second, CSV files not.
JSON_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:\d{2})?\z"
CSV_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2})?(?:Z|[+-]\d{2}:\d{2})?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def json_kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    kinds = {"VOID": "null", "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean"}
    # One look at the schema for all kinds: each would take it from the whole value again.
    kind = F.try_element_at(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]),
                            F.substring_index(F.schema_of_variant(v), "<", 1))
    return F.when(v.isNotNull(), F.coalesce(kind, F.lit("number")))


def variant_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def json_integer(v: Column, kind: Column) -> Column:
    """BIGINT from a JSON integer, a number with zero fraction, or a string of digits.

    NULL when the value is none of these or does not fit 64 bits.
    """
    text = variant_text(v)
    as_double = F.try_variant_get(v, "$", "double")
    from_number = (
        F.when(F.regexp_like(text, F.lit(r"^-?\d+\z")), text.try_cast("bigint"))
        .when(
            (as_double == F.floor(as_double)) & (as_double >= F.lit(-(2.0**63))) & (as_double < F.lit(2.0**63)),
            as_double.cast("bigint"),
        )
    )
    from_string = F.when(F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast("bigint"))
    return F.when(kind == "number", from_number).when(kind == "string", from_string)


def int32_text(text: Column) -> Column:
    """INT from text of an optional sign and digits within 32 bits; NULL otherwise (no spaces, no point)."""
    return F.when(F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast("int"))


def timestamp_text(text: Column, keep_wall_clock: bool) -> Column:
    """TIMESTAMP_NTZ from ISO-8601 text naming a real calendar date and time.

    A date alone means midnight. With ``keep_wall_clock`` a zone suffix is
    dropped and the written time kept; otherwise the time is converted to UTC
    wall-clock by subtracting the offset. NULL when the text does not match or
    names no real date or time.

    One full-pattern match validates the shape; what is left to check is the
    calendar, which the cast does. Only a fraction or an offset takes more steps.
    """
    matched = F.regexp_like(text, F.lit(JSON_TIMESTAMP_TEXT if keep_wall_clock else CSV_TIMESTAMP_TEXT))
    length = F.length(text)
    written = (
        F.when(length < 19, F.substring(text, 1, 10))
        .when(F.substring(text, 20, 1) == ".", F.regexp_extract(text, r"^.{19}\.\d{1,6}", 0))
        .otherwise(F.substring(text, 1, 19))
    )
    local = written.try_cast("timestamp_ntz")
    if keep_wall_clock:
        return F.when(matched, local)
    sign = F.substring(text, -6, 1)
    zh = F.substring(text, -5, 2).try_cast("int")
    zm = F.substring(text, -2, 2).try_cast("int")
    minutes = F.when((length == 10) | ~sign.isin("+", "-"), F.lit(0)).when(
        (zh <= 18) & (zm < 60), F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1)) * (zh * 60 + zm))
    return F.when(matched, F.try_subtract(local, F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))))


def epoch_seconds_ntz(seconds: Column) -> Column:
    """TIMESTAMP_NTZ of epoch seconds read as UTC, independent of the session time zone."""
    days = F.floor(seconds / 86400)
    interval = F.make_dt_interval(
        days.try_cast("int"), F.lit(0), F.lit(0), (seconds - days * 86400).try_cast("decimal(18,6)")
    )
    # Beyond these bounds an interval overflows, and so would any timestamp.
    return F.when(F.abs(seconds) < 9.2e12, F.try_add(F.expr(EPOCH_NTZ), interval))


def json_timestamp(v: Column, kind: Column) -> Column:
    """Hire time from a JSON value: epoch seconds, or ISO text kept as written wall-clock."""
    return F.when(kind == "number", epoch_seconds_ntz(F.try_variant_get(v, "$", "double"))).when(
        kind == "string", timestamp_text(variant_text(v), keep_wall_clock=True)
    )
