"""Stored hiring tables: their fixed schemas, keys and how to open them.

A table lives in a folder ``<root>/<name>.parquet`` holding Parquet part
files. The same layout serves the read-only input tables and the writable
warehouse that the load and batch jobs append to. Jobs that replace rows publish
a release (see :mod:`hirewise.sources.storage`); its tables take the place of the
folders from then on. ``hired_employees`` may be laid out by hire year, with one
subfolder for each; appends keep the layout, and :func:`hires_in_year` reads one year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewise.functions.calendar import in_year
from hirewise.sources.storage import children, released_path

YEAR = "hire_year"


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and unique name column of one stored table."""

    name: str
    schema: T.StructType
    key: str
    unique_name: str | None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


DEPARTMENTS = TableSpec(
    "departments",
    T.StructType([T.StructField("id", T.LongType()), T.StructField("department", T.StringType())]),
    key="id",
    unique_name="department",
)
JOBS = TableSpec(
    "jobs",
    T.StructType([T.StructField("id", T.LongType()), T.StructField("job", T.StringType())]),
    key="id",
    unique_name="job",
)
HIRED_EMPLOYEES = TableSpec(
    "hired_employees",
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("department_id", T.LongType()),
            T.StructField("job_id", T.LongType()),
        ]
    ),
    key="id",
    unique_name=None,
)

STORED_TABLES: dict[str, TableSpec] = {t.name: t for t in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder that holds the table now: in the last release with it, or else its own."""
    return released_path(spark, root, f"{name}.parquet") or table_path(root, name)


def _stored_columns(df: DataFrame, name: str) -> DataFrame:
    spec = STORED_TABLES.get(name)
    if spec is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open one table of a folder; stored tables come back in their fixed column order."""
    return _stored_columns(spark.read.parquet(current_path(spark, root, name)), name)


def is_by_year(spark: SparkSession, path: str) -> bool:
    return any(name.startswith(f"{YEAR}=") for name in children(spark, path))


def write_table(df: DataFrame, path: str, by_year: bool, mode: str = "error") -> None:
    """Write rows to a table folder; by year each task writes its own file for each year it holds."""
    if by_year:
        df.withColumn(YEAR, F.year("datetime")).write.mode(mode).partitionBy(YEAR).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def hires_in_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """The hires of one calendar year; where the table is laid out by year, only that year's files are read."""
    path = current_path(spark, root, "hired_employees")
    df = spark.read.parquet(path)
    if is_by_year(spark, path):
        df = df.where(F.col(YEAR) == year)
    return _stored_columns(df, "hired_employees").where(in_year("datetime", year))


class HiringData:
    """Lazy handles on every table of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def hires(self) -> DataFrame:
        return self.table("hired_employees")

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def batch_log(self) -> DataFrame:
        return self.table("batch_requests")

    @property
    def load_requests(self) -> DataFrame:
        return self.table("load_requests")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")
