"""CSV load jobs: scanning landing files, checking keys, and loading them all or nothing.

A load request names a target table and a landing file. Requests of one
table are applied in ``requested_at`` order (ties by ``request_id``), each
against the stored table plus the rows of earlier loaded requests: a file is
rejected when two of its rows share an id (or, for departments and jobs, a
non-NULL name) or when one of them is already stored. Rows without an id claim
none; when their request is loaded, they get new ids above every id stored or
present in a landing file.
Malformed fields load as NULL; the malformed-lines report lists them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.admission import decide_units
from hirewise.operators.ids import number_rows
from hirewise.operators.ledger import AppendLedger
from hirewise.operators.lineage import cut_lineage, pin_utc
from hirewise.operators.partitioning import by_size
from hirewise.plans.batches import key_structs, stored_key_table
from hirewise.sources.landing import FILE_SCHEMAS, line_ids, lines_of, parse_lines, requested_files
from hirewise.sources.csv_files import read_folder
from hirewise.sources.storage import exists
from hirewise.sources.tables import STORED_TABLES, HiringData, current_path, read_table, table_path, write_table

KNOWN_TABLES = list(FILE_SCHEMAS)
NAME_COLUMN = {"departments": "department", "jobs": "job"}


class UnknownTableError(ValueError):
    """The request names no stored table."""


class MissingFileError(FileNotFoundError):
    """The request names a file absent from the landing area."""


class LoadRejectedError(RuntimeError):
    """The file's keys clash inside the file or with stored rows; nothing was written."""


def scan_files(lines: DataFrame, requests: DataFrame, table: str) -> DataFrame:
    """Typed rows of every file requested for ``table`` (table name matched exactly)."""
    pin_utc(lines.sparkSession)
    files = requested_files(requests, [table])
    return parse_lines(lines_of(lines, files), table, keep=["table_name"])


def csv_scan_hired_employees(lines: DataFrame, requests: DataFrame) -> DataFrame:
    rows = scan_files(lines, requests, "hired_employees")
    return rows.select("file_name", "line_no", "id", "name", "datetime", "department_id", "job_id", "malformed")


def csv_scan_dimension_files(lines: DataFrame, requests: DataFrame) -> DataFrame:
    parts = [
        scan_files(lines, requests, t).select(
            "file_name", "line_no", "table_name", "id", F.col(NAME_COLUMN[t]).alias("name"), "malformed"
        )
        for t in ("departments", "jobs")
    ]
    return parts[0].unionByName(parts[1])


def csv_malformed_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Lines that do not fit the schema of the table they are loaded into, with the reason."""
    out = None
    for t in KNOWN_TABLES:
        bad = scan_files(lines, requests, t).where("malformed").select(
            "file_name", "line_no", "table_name", "line", "reason"
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def quarantine_malformed_lines(lines: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Add the malformed lines to a side table at ``path`` and return that table.

    Lines that it already holds are left out, so a second run adds nothing twice.
    """
    report = csv_malformed_lines(lines, requests)
    spark = report.sparkSession
    if exists(spark, path):
        held = spark.read.schema(report.schema).parquet(path)
        report = report.join(held, ["file_name", "line_no", "table_name", "line"], "left_anti").select(report.columns)
    report.write.mode("append").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def with_assigned_ids(
    rows: DataFrame, *in_use: DataFrame, order: tuple[str, ...] = ("file_name", "line_no")
) -> DataFrame:
    """Rows with ``id`` filled: parsed ids kept, NULL ids numbered above every id in use.

    The frames ``in_use`` hold ids in their column ``id``. Among them must be the
    ids of ``rows``, or one at least as large. The ceiling is one row, broadcast
    to the numbered rows. ``order`` names the columns that identify a row.
    """
    ids = reduce(DataFrame.unionByName, [ids.select(F.col("id").cast("long").alias("id")) for ids in in_use])
    top = ids.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_top")).withColumn("_k", F.lit(0))
    # Numbered from 1 and raised afterwards: numbering reads its rows twice, and would look for the ceiling twice.
    numbered = (
        number_rows(rows.where(F.col("id").isNull()), list(order), F.lit(0))
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(top), "_k", "inner")
        .withColumn("id", F.col("_top") + F.col("new_id"))
        .drop("_k", "_top", "new_id")
    )
    kept = rows.where(F.col("id").isNotNull()).withColumn("id", F.col("id").cast("long"))
    return kept.unionByName(numbered)


def assign_missing_ids(lines: DataFrame, requests: DataFrame, hires: DataFrame) -> DataFrame:
    # Written first: the rows are read several times, and a filter on a parsed column would parse each line again.
    rows = cut_lineage(csv_scan_hired_employees(lines, requests).select("file_name", "line_no", "id"))
    return with_assigned_ids(rows, hires, rows).select("file_name", "line_no", "id")


def primary_key_check(lines: DataFrame, requests: DataFrame, hires: DataFrame) -> DataFrame:
    """Ids repeated inside a landing employee file or already stored, per file (dry run)."""
    rows = cut_lineage(csv_scan_hired_employees(lines, requests).select("file_name", F.col("id").cast("long").alias("id")))
    # Dealt by id and by the number of rows, so that no task's share grows with the tables.
    size = rows.count() + hires.count()
    per_id = by_size(rows.where(F.col("id").isNotNull()), size, "id").groupBy("file_name", "id").agg(
        F.count(F.lit(1)).alias("lines"))
    repeated = per_id.where(F.col("lines") >= 2).select(
        "file_name", "id", F.lit("repeated_in_file").alias("reason"), "lines"
    )
    # Written, so that Spark knows the size and sends few ids to the stored rows instead of moving those.
    sent = cut_lineage(per_id.select("id").distinct())
    held = hires.select("id").join(by_size(sent, size, "id"), "id")
    stored = per_id.join(held, "id", "left_semi").select(
        "file_name", "id", F.lit("already_stored").alias("reason"), "lines"
    )
    return repeated.unionByName(stored)


def unique_name_check(lines: DataFrame, requests: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Names repeated inside a landing department or job file or already stored (dry run)."""
    stored = {"departments": departments, "jobs": jobs}
    out = None
    for t in ("departments", "jobs"):
        col = NAME_COLUMN[t]
        per_name = (
            scan_files(lines, requests, t)
            .where(F.col(col).isNotNull())
            .groupBy("file_name", "table_name", F.col(col).alias("name"))
            .agg(F.count(F.lit(1)).alias("lines"))
        )
        repeated = per_name.where(F.col("lines") >= 2).withColumn("reason", F.lit("repeated_in_file"))
        held = stored[t].where(F.col(col).isNotNull()).select(F.col(col).alias("name"))
        already = per_name.join(held, "name", "left_semi").withColumn("reason", F.lit("already_stored"))
        part = repeated.unionByName(already).select("file_name", "table_name", "name", "reason", "lines")
        out = part if out is None else out.unionByName(part)
    return out


class LandingRows:
    """Landing lines, with what several steps of a job need of them found once.

    Each load parses the files of its own requests. A job that goes on to use the
    parsed rows gives all ``requests``; then each table's files are parsed once for all steps.
    """

    def __init__(self, lines: DataFrame, requests: DataFrame | None = None):
        self.lines = lines
        self.requests = requests
        self._parsed: dict[str, DataFrame] = {}

    def parsed(self, requests: DataFrame, table: str) -> DataFrame:
        """At least the rows of the files that ``requests`` name for ``table``: file_name, table_name, line_no, its columns."""
        if self.requests is None:
            return self._parse(requests, table)
        if table not in self._parsed:
            self._parsed[table] = self._parse(self.requests, table)
        return self._parsed[table]

    def _parse(self, requests: DataFrame, table: str) -> DataFrame:
        rows = scan_files(self.lines, requests, table)
        return cut_lineage(rows.select("file_name", "table_name", "line_no", *STORED_TABLES[table].columns))

    @cached_property
    def largest_id(self) -> DataFrame:
        """One row: the largest ``id`` in any landing file, whichever table it is meant for."""
        return cut_lineage(line_ids(self.lines).agg(F.max("id").alias("id")))


@dataclass
class TableUnits:
    """A table's load requests prepared for deciding."""

    units: DataFrame  # request_id, file_name, requested_at, rows, pre ('missing_file', 'repeated_key' or NULL)
    parsed: DataFrame  # file rows: file_name, table_name, line_no, then the stored table's columns
    keys: DataFrame  # request_id, kind, key (for requests whose pre is NULL)
    stored_keys: DataFrame  # kind, key

    def rows_of(self, loads: DataFrame, *in_use: DataFrame) -> DataFrame:
        """The rows that the requests in ``loads`` (request_id, file_name) add, each with an id.

        ``sent_id`` is the id in the file, NULL where the row had none; such rows
        are numbered above the ids ``in_use``, see :func:`with_assigned_ids`.
        """
        rows = self.parsed.join(loads, "file_name", "inner").withColumn("sent_id", F.col("id").cast("long"))
        return with_assigned_ids(rows, *in_use, order=("request_id", "file_name", "line_no"))


def table_units(
    requests: DataFrame,
    landing_files: DataFrame,
    landing: LandingRows,
    stored: DataFrame,
    table: str,
) -> TableUnits:
    """Per-file checks of every request of ``table`` and the keys each would claim.

    Checks are per file, the same for every request of a file, and run as
    aggregations over (file, key), so one very large file is spread over
    many tasks.
    """
    name_col = NAME_COLUMN.get(table)
    reqs = requests.where(F.col("table_name") == table).select("request_id", "file_name", "requested_at")
    present = landing_files.select("file_name").distinct().withColumn("_present", F.lit(True))
    parsed = landing.parsed(requests, table)  # read by the checks, the keys and the append
    name_aggs = (
        [F.count(F.col(name_col)).alias("names"), F.count_distinct(F.col(name_col)).alias("distinct_names")]
        if name_col
        else []
    )
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("id").alias("ids"), F.count_distinct("id").alias("distinct_ids"),
        *name_aggs,
    )
    repeats = F.col("distinct_ids") < F.col("ids")
    if name_col:
        repeats = repeats | (F.col("distinct_names") < F.col("names"))
    file_flags = per_file.select("file_name", "rows", repeats.alias("_repeats"))
    units = cut_lineage(
        reqs.join(present, "file_name", "left")
        .join(file_flags, "file_name", "left")
        .select(
            "request_id",
            "file_name",
            "requested_at",
            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
            F.when(F.col("_present").isNull(), "missing_file")
            .when(F.coalesce(F.col("_repeats"), F.lit(False)), "repeated_key")
            .alias("pre"),
        )
    )
    file_keys = parsed.select("file_name", F.inline(key_structs("id", name_col))).where(F.col("key").isNotNull())
    clean = units.where(F.col("pre").isNull()).select("request_id", "file_name")
    keys = file_keys.join(clean, "file_name", "inner").select("request_id", "kind", "key")
    return TableUnits(units, parsed, keys, stored_key_table(stored, name_col))


def decide_loads(
    requests: DataFrame,
    landing_files: DataFrame,
    landing: LandingRows,
    stored: DataFrame,
    table: str,
) -> tuple[DataFrame, DataFrame]:
    """Decide every request of ``table``; returns (decisions, rows of loaded requests).

    decisions: request_id, file_name, requested_at, status, inserted.
    rows: request_id plus the stored table's columns.
    """
    tu = table_units(requests, landing_files, landing, stored, table)
    units = tu.units.select(
        F.col("request_id").alias("unit"),
        F.struct("requested_at", "request_id").alias("ord"),
        "pre",
        F.lit(None).cast("string").alias("late"),
    )
    decided = decide_units(units, tu.keys.withColumnRenamed("request_id", "unit"), tu.stored_keys)
    status = (
        F.when(F.col("pre") == "missing_file", "missing_file").when(F.col("rule").isNull(), "loaded").otherwise("rejected")
    )
    decisions = cut_lineage(
        tu.units.join(decided.withColumnRenamed("unit", "request_id"), "request_id", "inner").select(
            "request_id",
            "file_name",
            "requested_at",
            status.alias("status"),
            F.when(status == "loaded", F.col("rows")).otherwise(F.lit(0)).cast("long").alias("inserted"),
        )
    )
    loaded_files = decisions.where(F.col("status") == "loaded").select("request_id", "file_name")
    rows = tu.rows_of(loaded_files, stored, landing.largest_id).select("request_id", *STORED_TABLES[table].columns)
    return decisions, rows


# -- loading into a warehouse ---------------------------------------------------------


def load_requested_files(
    spark: SparkSession, warehouse: str, requests: DataFrame, landing_files: DataFrame, lines: DataFrame, table: str,
    landing: LandingRows | None = None,
) -> DataFrame:
    """Apply every not yet decided request of ``table`` to the warehouse table.

    Keys are checked before anything is written; loaded rows are appended
    exactly once, also when the job is rerun after a stop. Returns
    (request_id, file_name, status, inserted) of every request of the table so far.
    ``landing`` shares what is parsed of ``lines`` with other steps of a job.
    """
    ledger = AppendLedger(spark, warehouse, f"csv_{table}")
    ledger.recover()
    pending = ledger.undecided(requests, "request_id")
    if not pending.where(F.col("table_name") == table).isEmpty():
        stored = read_table(spark, warehouse, table)
        decisions, rows = decide_loads(pending, landing_files, landing or LandingRows(lines), stored, table)
        ledger.commit(decisions, {table: rows.drop("request_id")})
    done = ledger.decisions()
    if done is None:
        return spark.createDataFrame([], "request_id bigint, file_name string, status string, inserted bigint")
    return done.select("request_id", "file_name", "status", "inserted")


def load_all_requests(
    spark: SparkSession, warehouse: str, requests: DataFrame, landing_files: DataFrame, lines: DataFrame,
    landing: LandingRows | None = None,
) -> DataFrame:
    """The load entry point over a log of requests: one outcome per request, every table."""
    landing = landing or LandingRows(lines)
    parts = [
        load_requested_files(spark, warehouse, requests, landing_files, lines, t, landing).withColumn("table_name", F.lit(t))
        for t in KNOWN_TABLES
    ]
    unknown = requests.where(~F.col("table_name").isin(KNOWN_TABLES) | F.col("table_name").isNull()).select(
        "request_id", "table_name", "file_name", F.lit("unknown_table").alias("status"),
        F.lit(0).cast("long").alias("inserted"),
    )
    out = unknown
    for p in parts:
        out = out.unionByName(p.select("request_id", "table_name", "file_name", "status", "inserted"))
    return out


def migrate_folder(spark: SparkSession, warehouse: str, folder: str, requests: DataFrame) -> DataFrame:
    """Load the CSV files of a folder into the warehouse, one outcome per request.

    Stored tables that are absent start empty. ``requests`` (request_id,
    table_name, file_name, requested_at) name files of the folder; safe to run
    again after a stop. Returns what :func:`load_all_requests` returns.
    """
    for name, spec in STORED_TABLES.items():
        if not exists(spark, current_path(spark, warehouse, name)):
            write_table(spark.createDataFrame([], spec.schema), table_path(warehouse, name), by_year=False)
    return load_all_requests(spark, warehouse, requests, *read_folder(spark, folder))


def load_csv_file(spark: SparkSession, warehouse: str, table_name: str, path: str) -> int:
    """Load the CSV file at ``path`` into a stored table; raises and returns what :func:`load_csv` does."""
    if table_name in KNOWN_TABLES and not exists(spark, path):
        raise MissingFileError(f"file not found: {path!r}")
    known = read_folder(spark, path) if table_name in KNOWN_TABLES else (None, None)
    return load_csv(spark, warehouse, table_name, path.rstrip("/").rsplit("/", 1)[-1], *known)


def load_csv(
    spark: SparkSession, warehouse: str, table_name: str, file_name: str, landing_files: DataFrame, lines: DataFrame
) -> int:
    """Load one landing file into one table, the way a single service call does.

    Raises UnknownTableError, MissingFileError or LoadRejectedError; returns
    the number of rows appended otherwise.
    """
    if table_name not in KNOWN_TABLES:
        raise UnknownTableError(f"unknown table: {table_name!r}")
    if landing_files.where(F.col("file_name") == file_name).isEmpty():
        raise MissingFileError(f"file not found: {file_name!r}")
    request_id = time.time_ns() // 1000
    request = spark.createDataFrame(
        [(request_id, table_name, file_name)], "request_id bigint, table_name string, file_name string"
    ).withColumn("requested_at", F.current_timestamp())
    outcome = load_requested_files(spark, warehouse, request, landing_files, lines, table_name).where(
        F.col("request_id") == request_id
    ).first()
    if outcome is None or outcome["status"] != "loaded":
        raise LoadRejectedError(f"load of {file_name!r} into {table_name} rejected: keys clash")
    return int(outcome["inserted"])


# -- entry points over a data folder -------------------------------------------------


def run_csv_scan_hired_employees(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return csv_scan_hired_employees(t.landing_lines, t.load_requests)


def run_csv_scan_dimension_files(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return csv_scan_dimension_files(t.landing_lines, t.load_requests)


def run_csv_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return csv_malformed_lines(t.landing_lines, t.load_requests)


def run_assign_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return assign_missing_ids(t.landing_lines, t.load_requests, t.hires)


def run_primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return primary_key_check(t.landing_lines, t.load_requests, t.hires)


def run_unique_name_check(spark: SparkSession, root: str) -> DataFrame:
    t = HiringData(spark, root)
    return unique_name_check(t.landing_lines, t.load_requests, t.departments, t.jobs)
