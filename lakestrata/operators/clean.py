"""Cleaning operators: required fields, deduplication by key, trimming.

The order matters and :func:`clean` keeps it: rows missing the required
field are dropped first, so such a row never displaces a good copy of the
same key; the survivor is chosen next; trimming runs last, so an all-space
value survives as ``''``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.text import strip_spaces


def require_non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null (pushed into the scan)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def deduplicate(df: DataFrame, keys: Sequence[str],
                order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one row per key; null keys form one group.

    Without ``order_by`` any one row survives, all of its columns from the
    same input row (a hash aggregation with map-side combining). With
    ``order_by`` the first row in that order survives; Spark limits each
    key to one row per map task before the shuffle, so a hot key does not
    flood one reducer.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from ``cols`` in place."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def clean(df: DataFrame, key: str = "id", required: str = "country",
          order_by: Sequence[Column | str] | None = None,
          within: Sequence[str] = (), trim: Sequence[str] | None = None) -> DataFrame:
    """Drop rows without ``required``, keep one row per ``key`` (per
    ``within`` group, e.g. per snapshot), then trim ``trim`` (default: the
    required column)."""
    kept = require_non_null(df, [required])
    kept = deduplicate(kept, [*within, key], order_by)
    return trim_columns(kept, [required] if trim is None else list(trim))
