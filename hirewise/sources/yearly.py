"""The fact laid out by hire year, so that a one-year report reads only that year's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.sources.tables import HIRED_EMPLOYEES, YEAR, write_table


def write_by_year(hires: DataFrame, path: str) -> None:
    """Write hires to a new folder, one subfolder for each calendar year and one for undated rows."""
    write_table(hires, path, by_year=True)


def read_by_year(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """The stored columns and ``hire_year``, of all hires or of those in one year."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HIRED_EMPLOYEES.schema.fields)
    hires = spark.read.schema(f"{schema}, {YEAR} int").parquet(path)
    return hires if year is None else hires.where(F.col(YEAR) == year)
