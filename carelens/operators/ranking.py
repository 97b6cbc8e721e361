"""Peer percentiles and per-group top-k.

``peer_percentile`` computes SQL's ``PERCENT_RANK`` = (rank - 1) / (n - 1)
with ties sharing the lowest rank and 0 for a lone row. A window partitioned
by the peer key would put every row of a peer group in one task, and peer
groups here are few and skewed (one measure can hold a third of all rows).
The default ``counts`` method ranks distinct values instead:

1. count rows per (peers, value) - a partial aggregate, so the hot group is
   combined map-side before the shuffle;
2. a running sum over that table gives the number of rows below each value. It
   runs inside ranges of values, and each range adds the total of those below
   it, so a peer group whose values all differ is spread over many tasks;
3. the ranks join back on (peers, value). The ranks table is bounded by the
   number of distinct values, so AQE broadcasts it when it is small and uses
   a skew-aware sort-merge join when it is not.

``method="window"`` keeps the direct ``percent_rank`` form for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges a value may fall in, for each factor of e between the smallest and the greatest.
RANGES_PER_E = 50


def value_range(value: str | Column) -> Column:
    """A range number that never falls as the number ``value`` grows, finer near zero."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.signum(v) * F.floor(F.log1p(F.abs(v.cast("double"))) * RANGES_PER_E)).cast("int")


def peer_percentile(
    df: DataFrame,
    peers: Sequence[str],
    value: str,
    out: str = "percentile",
    invert: bool = False,
    method: str = "counts",
    size: str | None = None,
) -> DataFrame:
    """Add ``out`` in [0, 1]: the value's percent rank among its peers.

    Rows with a NULL ``value`` must be removed by the caller. NULL peer keys
    form their own group. With ``invert`` the column is 1 - percent rank, so
    the lowest value scores 1.0 and a lone row scores 1.0. ``size`` names an
    optional column with the number of peers.
    """
    peers = list(peers)
    if method == "window":
        w = Window.partitionBy(*peers).orderBy(F.col(value).asc())
        pct = F.percent_rank().over(w)
        ranked = df.withColumn(out, (F.lit(1.0) - pct) if invert else pct)
        if size is not None:
            ranked = ranked.withColumn(size, F.count(F.lit(1)).over(Window.partitionBy(*peers)))
        return ranked
    if method != "counts":
        raise ValueError(f"unknown method {method!r}")

    counts = df.groupBy(*peers, value).agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn("_range", value_range(value))
    before = (Window.unboundedPreceding, -1)
    totals = counts.groupBy(*[F.col(c).alias(f"_t_{c}") for c in peers], F.col("_range").alias("_at")).agg(F.sum("_cnt").alias("_total"))
    of_peers = Window.partitionBy(*[f"_t_{c}" for c in peers])
    ranges = totals.select(
        *[f"_t_{c}" for c in peers],
        "_at",
        F.coalesce(F.sum("_total").over(of_peers.orderBy("_at").rowsBetween(*before)), F.lit(0)).alias("_lower"),
        F.sum("_total").over(of_peers).alias("_n"),
    )
    same_range = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in peers], F.col("_range") == F.col("_at"))
    inside = F.sum("_cnt").over(Window.partitionBy(*peers, "_range").orderBy(F.col(value).asc()).rowsBetween(*before))
    ranks = counts.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(ranges, same_range)
    ranks = ranks.select(*peers, value, (F.col("_lower") + F.col("_inside")).alias("_below"), "_n")
    pct = F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1).cast("double")).otherwise(F.lit(0.0))
    ranks = ranks.select(
        *[F.col(c).alias(f"_r_{c}") for c in peers + [value]],
        ((F.lit(1.0) - pct) if invert else pct).alias(out),
        *([F.col("_n").alias(size)] if size is not None else []),
    )
    right = ranks
    cond = reduce(
        lambda a, b: a & b,
        [df[c].eqNullSafe(right[f"_r_{c}"]) for c in peers] + [df[value] == right[f"_r_{value}"]],
    )
    return df.join(right, cond, "inner").drop(*[f"_r_{c}" for c in peers + [value]])


def top_k_per_group(df: DataFrame, group: Sequence[str], order, k: int, position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows per group under ``order``, numbering them from 1.

    ``order`` must break ties so the result is deterministic. The rows are
    first cut to each partition's local top k, which Spark plans as a
    group-limit before the shuffle, so at most k rows per group and input
    partition cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
