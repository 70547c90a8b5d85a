"""Text helpers for names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_blank(col: Column) -> Column:
    """True for empty text or text made only of (Unicode) white space."""
    return F.regexp_like(col, F.lit(r"(?U)^\s*$"))


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFKC, full case folding, trimmed, inner white-space runs collapsed to one space.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; it is applied to dimension names only.
    """
    return names.map(_fold)
