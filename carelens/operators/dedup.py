"""Duplicate handling.

Both operators are single aggregations keyed by the caller's key, so Spark
combines rows map-side before the shuffle and no key ever needs its rows in
one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    label: str | None = None,
    copies: str | None = None,
) -> DataFrame:
    """One row per key tuple (NULLs equal NULLs), keeping the greatest ``label``.

    ``dropDuplicates`` would keep an arbitrary label; ``max`` makes the choice
    deterministic. ``copies`` names an optional column with the number of rows
    collapsed into each output row.
    """
    aggs = []
    if label is not None:
        aggs.append(F.max(label).alias(label))
    if copies is not None:
        aggs.append(F.count(F.lit(1)).alias(copies))
    if not aggs:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*aggs)


def consistent_rows(df: DataFrame, key: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split keys into those whose rows all agree and those that conflict.

    Returns ``(agreed, conflicting_keys)``: ``agreed`` has one row per key whose
    rows are identical on ``columns`` (exact repeats count once), and
    ``conflicting_keys`` lists keys with two or more different rows. One
    aggregation does both: the rows agree exactly when the smallest and the
    greatest row struct are equal.
    """
    row = F.struct(*[F.col(c) for c in columns])
    per_key = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    agreed = per_key.where(same).select(key, *[F.col(f"_lo.{c}").alias(c) for c in columns if c != key])
    conflicting = per_key.where(~same).select(key)
    return agreed, conflicting
