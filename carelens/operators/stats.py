"""Grouped statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import rnd


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    min_n: int = 1,
    label: str | None = None,
    count_name: str = "rows",
    mean_name: str = "mean_score",
    stddev_name: str = "stddev_score",
    places: int = 2,
) -> DataFrame:
    """Row count, mean and sample deviation per group, dropping groups under ``min_n``.

    The sample deviation of a single row is NULL. ``label`` keeps the greatest
    label of the group; a group has few different labels, and gathering those
    spares the sort of all rows that the maximum of a text needs.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if label is not None:
        aggs.append(F.array_max(F.collect_set(label)).alias(label))
    aggs += [
        rnd(F.avg(value), places).alias(mean_name),
        rnd(F.stddev_samp(value), places).alias(stddev_name),
    ]
    return df.groupBy(*keys).agg(*aggs).where(F.col(count_name) >= min_n)


def composite_index(
    df: DataFrame,
    entity: Sequence[str],
    measure: str,
    percentile: str,
    value: str,
    measures_name: str = "measures",
    index_name: str = "composite_index",
    value_name: str = "mean_score",
) -> DataFrame:
    """Per entity: distinct measures, mean percentile (4 places), mean value (2 places)."""
    return df.groupBy(*entity).agg(
        F.count_distinct(measure).alias(measures_name),
        rnd(F.avg(percentile), 4).alias(index_name),
        rnd(F.avg(value), 2).alias(value_name),
    )


def pearson_expr(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation; NULL for fewer than 2 pairs or a constant side.

    ``corr`` raises a division by zero on a constant column under ANSI mode;
    ``try_divide`` returns NULL instead.
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson(df: DataFrame, x: str, y: str, places: int | None = 4) -> DataFrame:
    """One row: n_pairs over rows where both are non-NULL, and their correlation."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    corr = pearson_expr(F.col(x).cast("double"), F.col(y).cast("double"))
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        (rnd(corr, places) if places is not None else corr).alias("correlation"),
    )
