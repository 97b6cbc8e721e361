"""Latest-period selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, date: str, scope: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` at the greatest non-NULL ``date`` of ``scope`` (default ``df``).

    The greatest date is an uncorrelated scalar subquery: Spark computes it
    once with a partial aggregate and then filters with the value. On a table
    partitioned by ``date`` (the published timely-care fact) the filter is a
    partition filter, so only the latest period's files are read; on a raw
    extract the date is parsed from text, so the filter runs after parsing.
    The result is empty when every date is NULL.
    """
    source = df if scope is None else scope
    latest = source.agg(F.max(date)).scalar()
    return df.where(F.col(date) == latest)


def latest_per_group(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """All rows at each group's own greatest ``date``; NULL keys and dates drop out.

    The per-group maxima are one row per group and travel to the rows through
    a semi join, which AQE turns into a broadcast when the groups are few.
    """
    keys = list(keys)
    present = df.where(F.col(date).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    latest = present.groupBy(*keys).agg(F.max(date).alias(date))
    return df.join(latest, on=keys + [date], how="left_semi")
