"""Column expressions over hire times (``TIMESTAMP_NTZ`` wall-clock values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; folded to a constant so Parquet filters can use it."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(ts: str | Column, year: int) -> Column:
    """Half-open range test for one calendar year.

    Written as a range rather than ``year(ts) = y`` so both bounds reach the
    Parquet scan as pushed filters and row groups outside the year are skipped.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(f"{year:04d}-01-01 00:00:00")) & (col < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def in_range(ts: str | Column, start: str, end: str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(start)) & (col < ntz(end))


def quarter_counts(ts: str = "datetime") -> list[Column]:
    """Q1..Q4 hire counts; an empty quarter counts 0, never NULL."""
    q = F.quarter(F.col(ts))
    return [F.count_if(q == n).alias(f"Q{n}") for n in range(1, 5)]


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive number of a calendar quarter, so that neighbours differ by one."""
    return year.cast("long") * 4 + (quarter.cast("long") - 1)
