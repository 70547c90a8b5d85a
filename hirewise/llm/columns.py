"""Adding computed columns to a table of texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def extended_schema(df: DataFrame, added: list[StructField], dropped: Iterable[str] = ()) -> StructType:
    """The schema of ``df`` without ``dropped``, then ``added``; an added column replaces one of its name."""
    gone = {f.name.lower() for f in added} | {name.lower() for name in dropped}
    return StructType([f for f in df.schema.fields if f.name.lower() not in gone] + added)


def with_arrays(batch, names: list[str], arrays: dict[str, pa.Array]) -> pa.RecordBatch:
    """The columns called ``names``, taken from ``arrays`` where given there, else from ``batch``."""
    return pa.RecordBatch.from_arrays(
        [arrays[n] if n in arrays else batch.column(batch.schema.get_field_index(n)) for n in names], names
    )


def add_columns(
    df: DataFrame,
    added: list[StructField],
    start: Callable[[], Callable[[pa.RecordBatch], dict[str, pa.Array]]],
    dropped: Iterable[str] = (),
    rows: int = 1024,
) -> DataFrame:
    """Add columns that Python computes from whole batches; no row moves between partitions.

    ``start`` runs once per task and returns the function that maps a batch of
    at most ``rows`` rows to the new columns by name.
    """
    schema = extended_schema(df, added, dropped)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield with_arrays(part, names, compute(part))
        del compute
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, name: str) -> list[str]:
    """The texts of one column, with the empty text for null."""
    return [t or "" for t in batch.column(name).to_pylist()]
