"""Headerless CSV files in the landing area, read as typed rows under a fixed schema.

The landing area is a table of lines ``(file_name, line_no, line)``; a file
is its lines in ``line_no`` order. Parsing is a per-line projection in Spark
SQL expressions: a regular expression splits the fields (a double-quoted
field may hold commas and doubled quotes), and each field is typed by the
target table's schema. Nothing is inferred.

Field rules:

* an empty field, quoted or not, is NULL;
* integers are an optional sign and decimal digits within 32 bits, else NULL;
* timestamps are ``YYYY-MM-DD``, optionally ``T`` or a space and
  ``HH:MM:SS``, optionally ``Z`` or ``±HH:MM``; an offset converts the time
  to UTC wall-clock, a date alone means midnight; anything else is NULL;
* text is kept exactly as written;
* missing fields are NULL and extra fields are dropped.

A row is malformed when it has another number of fields than the schema or a
non-empty field became NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.functions.values import int32_text, timestamp_text
from hirewise.operators.partitioning import spread

# One field per match, each preceded by a comma (the line gets one in front):
# a double-quoted field (quotes doubled inside) or a run of non-commas. Every
# match consumes its comma, so empty fields never make zero-length matches. The
# possessive groups keep long fields off the matcher's stack. Quotes that do not
# enclose a whole field are text.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
CSV_FIELD = rf',({QUOTED_FIELD}(?=,|\z)|[^,]*)'

# Field layout of the files of each table: (column, type).
FILE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "departments": [("id", "int"), ("department", "string")],
    "jobs": [("id", "int"), ("job", "string")],
    "hired_employees": [
        ("id", "int"),
        ("name", "string"),
        ("datetime", "timestamp"),
        ("department_id", "int"),
        ("job_id", "int"),
    ],
}


def split_fields(line: Column) -> Column:
    """The fields as written; only a line with a quote needs the regular expression."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Field text without its surrounding quotes; NULL when empty."""
    quoted = field.startswith('"') & F.regexp_like(field, F.lit(rf"^{QUOTED_FIELD}\z"))
    text = F.when(quoted, F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')).otherwise(
        field
    )
    return F.when(text != "", text)


def typed_field(text: Column, typ: str) -> Column:
    if typ == "int":
        return int32_text(text)
    if typ == "timestamp":
        return timestamp_text(text, keep_wall_clock=False)
    return text


def is_blank_line(line: Column) -> Column:
    return F.trim(line) == ""


def parse_lines(lines: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of non-blank lines for ``table``'s file schema.

    Adds the schema's columns, ``n_fields``, ``malformed`` and ``reason``
    ('too_few_fields', 'too_many_fields', 'bad_value' or NULL).
    """
    schema = FILE_SCHEMAS[table]
    keep = keep or []
    base = ["file_name", "line_no", "line", *keep]
    # Staged projections keep each generated expression small: split once,
    # unquote each field once, type each field once, then flag.
    fields = lines.where(~is_blank_line(F.col("line"))).select(
        *base, split_fields(F.col("line")).alias("_f")
    )
    texts = fields.select(
        *base,
        F.size("_f").alias("n_fields"),
        *[unquote(F.get(F.col("_f"), i)).alias(f"_t{i}") for i in range(len(schema))],
    )
    typed = texts.select(
        *base,
        "n_fields",
        *[F.col(f"_t{i}") for i in range(len(schema))],
        *[typed_field(F.col(f"_t{i}"), typ).alias(name) for i, (name, typ) in enumerate(schema)],
    )
    bad_value = F.lit(False)
    for i, (name, typ) in enumerate(schema):
        if typ != "string":
            bad_value = bad_value | (F.col(f"_t{i}").isNotNull() & F.col(name).isNull())
    reason = (
        F.when(F.col("n_fields") < len(schema), "too_few_fields")
        .when(F.col("n_fields") > len(schema), "too_many_fields")
        .when(bad_value, "bad_value")
    )
    return typed.select(
        *base, *[name for name, _ in schema], "n_fields", reason.alias("reason")
    ).withColumn("malformed", F.col("reason").isNotNull())


def requested_files(requests: DataFrame, tables: list[str]) -> DataFrame:
    """Distinct (file_name, table_name) that requests name with one of ``tables`` exactly."""
    return requests.where(F.col("table_name").isin(tables)).select("file_name", "table_name").distinct()


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landing lines of the given files, with the file's table_name.

    The file list holds one row per requested file; it joins as a broadcast
    while small and as a shuffle join otherwise, as the optimizer sizes it.
    """
    return spread(lines.select("file_name", "line_no", "line")).join(files, "file_name", "inner")


def line_ids(lines: DataFrame) -> DataFrame:
    """The ``id`` (first field) of every landing line, whichever table its file is meant for."""
    line = F.col("line")
    first = F.when(line.contains('"'), F.regexp_extract(F.concat(F.lit(","), line), CSV_FIELD, 1)).otherwise(
        F.substring_index(line, ",", 1))
    return lines.select(first.alias("first")).select(int32_text(unquote(F.col("first"))).cast("long").alias("id"))
