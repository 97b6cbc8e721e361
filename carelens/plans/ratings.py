"""Overall star ratings: distribution, group means, extremes and in-state rank.

All summaries start from the rated hospitals: the dimension joined to the
overall-rating fact where a rating is available. Group summaries are one
aggregation each; the dimension is one row per facility, so the join is a
broadcast once AQE sees its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rnd
from carelens.operators import peer_percentile
from carelens.plans import sqltext as q
from carelens.plans.warehouse import warehouse, with_warehouse


def rating_summary(rated: DataFrame, keys: Sequence[str], min_n: int = 1) -> DataFrame:
    """Rated hospitals and their mean rating (2 places) per group."""
    return (
        rated.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("hospitals_with_rating"),
            rnd(F.avg(F.col("overall_rating").cast("double")), 2).alias("avg_rating"),
        )
        .where(F.col("hospitals_with_rating") >= min_n)
    )


def rating_distribution(spark: SparkSession, root) -> DataFrame:
    """Hospitals with an available rating at each star level, by star."""
    wh = warehouse(spark, root)
    return (
        wh.overall.where("is_available")
        .groupBy("overall_rating")
        .agg(F.count(F.lit(1)).alias("hospitals"))
        .orderBy("overall_rating")
    )


def rating_by_state(spark: SparkSession, root) -> DataFrame:
    """Rated hospitals and mean rating per state (a NULL state is its own row)."""
    wh = warehouse(spark, root)
    return rating_summary(wh.rated, ["state"]).orderBy(F.col("avg_rating").desc(), F.col("state").asc())


def rating_by_ownership(spark: SparkSession, root) -> DataFrame:
    """Rated hospitals and mean rating per ownership group, largest group first."""
    wh = warehouse(spark, root)
    return rating_summary(wh.rated, ["ownership_group"]).orderBy(
        F.col("hospitals_with_rating").desc(), F.col("ownership_group").asc()
    )


def rating_by_type_ownership(spark: SparkSession, root, min_n: int = 10) -> DataFrame:
    """Mean rating per type and ownership cell with at least ``min_n`` rated hospitals."""
    wh = warehouse(spark, root)
    return rating_summary(wh.rated, ["hospital_type_group", "ownership_group"], min_n).orderBy(
        "hospital_type_group", "ownership_group"
    )


def rating_by_type_ownership_all(spark: SparkSession, root) -> DataFrame:
    """Reporting view: every type and ownership cell, no minimum size, unsorted."""
    wh = warehouse(spark, root)
    return rating_summary(wh.rated, ["hospital_type_group", "ownership_group"], 1)


def rating_by_emergency_services(spark: SparkSession, root) -> DataFrame:
    """Rated hospitals and mean rating by emergency-services flag (true, false, unknown)."""
    wh = warehouse(spark, root)
    return rating_summary(wh.rated, ["has_emergency_services"]).orderBy(
        F.col("has_emergency_services").desc_nulls_last()
    )


def rating_spread_by_state(spark: SparkSession, root) -> DataFrame:
    """How uneven overall ratings are inside each state, each rated hospital once.

    Beside the state mean, the sample deviation and the lowest and highest
    star show whether a state's hospitals are alike or far apart. A state
    with one rated hospital has a NULL deviation; a NULL state is its own row.
    One aggregation with map-side partial sums; nothing is collected.
    """
    wh = warehouse(spark, root)
    stars = F.col("overall_rating").cast("double")
    return (
        wh.rated.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("hospitals_with_rating"),
            rnd(F.avg(stars), 2).alias("avg_rating"),
            rnd(F.stddev_samp(stars), 2).alias("stddev_rating"),
            F.min("overall_rating").alias("min_rating"),
            F.max("overall_rating").alias("max_rating"),
        )
        .orderBy(F.col("stddev_rating").desc_nulls_last(), F.col("state").asc())
    )


def national_rating_kpi(spark: SparkSession, root) -> DataFrame:
    """National count of rated hospitals and their mean rating, each hospital once."""
    wh = warehouse(spark, root)
    return wh.overall.where("is_available").agg(
        F.count(F.lit(1)).alias("hospitals_with_rating"),
        rnd(F.avg(F.col("overall_rating").cast("double")), 2).alias("avg_rating"),
    )


def state_extremes(df: DataFrame, state: str, value: str) -> DataFrame:
    """The greatest and the smallest ``value`` among non-NULL states, as 'top' and 'bottom'.

    Ties go to the alphabetically first state. One aggregation over struct
    minima finds both rows without sorting; no row at all when no state is
    known.
    """
    known = df.where(F.col(state).isNotNull() & F.col(value).isNotNull())
    picked = known.agg(
        F.min(F.struct((-F.col(value)).alias("k"), F.col(state).alias("s"), F.col(value).alias("v"))).alias("top"),
        F.min(F.struct(F.col(value).alias("k"), F.col(state).alias("s"), F.col(value).alias("v"))).alias("bottom"),
    ).where(F.col("top").isNotNull())
    both = picked.select(
        F.explode(
            F.array(
                F.struct(F.lit("top").alias("extreme"), F.col("top.s").alias(state), F.col("top.v").alias(value)),
                F.struct(F.lit("bottom").alias("extreme"), F.col("bottom.s").alias(state), F.col("bottom.v").alias(value)),
            )
        ).alias("e")
    )
    return both.select("e.extreme", f"e.{state}", f"e.{value}")


def rating_state_extremes(spark: SparkSession, root) -> DataFrame:
    """Best and worst state by mean overall rating."""
    return state_extremes(rating_by_state(spark, root), "state", "avg_rating")


def overall_rating_rank_in_state(spark: SparkSession, root) -> DataFrame:
    """Each rated hospital's percent rank of overall rating within its state."""
    wh = warehouse(spark, root)
    rated = wh.rated.where(F.col("state").isNotNull()).select("facility_id", "state", "overall_rating")
    ranked = peer_percentile(rated, ["state"], "overall_rating", out="state_percentile", size="hospitals_in_state")
    return ranked.select("facility_id", "state", "overall_rating", "hospitals_in_state", "state_percentile")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _summary_sql(keys: str, min_n: int = 1) -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS hospitals_with_rating,
    {q.rnd('avg(CAST(overall_rating AS DOUBLE))', 2)} AS avg_rating
FROM rated GROUP BY {keys} HAVING count(*) >= {min_n}"""


RATING_DISTRIBUTION_SQL = with_warehouse("""
SELECT overall_rating, count(*)::BIGINT AS hospitals FROM fact_overall_rating
WHERE is_available GROUP BY overall_rating ORDER BY overall_rating""")

RATING_BY_STATE_SQL = with_warehouse(_summary_sql("state") + " ORDER BY avg_rating DESC, state")
RATING_BY_OWNERSHIP_SQL = with_warehouse(_summary_sql("ownership_group"))
RATING_BY_TYPE_OWNERSHIP_SQL = with_warehouse(_summary_sql("hospital_type_group, ownership_group", 10))
RATING_BY_TYPE_OWNERSHIP_ALL_SQL = with_warehouse(_summary_sql("hospital_type_group, ownership_group", 1))
RATING_BY_EMERGENCY_SERVICES_SQL = with_warehouse(_summary_sql("has_emergency_services"))

RATING_SPREAD_BY_STATE_SQL = with_warehouse(f"""
SELECT state, count(*)::BIGINT AS hospitals_with_rating,
    {q.rnd('avg(CAST(overall_rating AS DOUBLE))', 2)} AS avg_rating,
    {q.rnd('stddev_samp(CAST(overall_rating AS DOUBLE))', 2)} AS stddev_rating,
    min(overall_rating) AS min_rating, max(overall_rating) AS max_rating
FROM rated GROUP BY state""")

NATIONAL_RATING_KPI_SQL = with_warehouse(f"""
SELECT count(*)::BIGINT AS hospitals_with_rating,
    {q.rnd('avg(CAST(overall_rating AS DOUBLE))', 2)} AS avg_rating
FROM fact_overall_rating WHERE is_available""")

RATING_STATE_EXTREMES_SQL = with_warehouse(f"""
WITH s AS ({_summary_sql('state')}), k AS (SELECT * FROM s WHERE state IS NOT NULL)
SELECT * FROM (SELECT 'top' AS extreme, state, avg_rating FROM k ORDER BY avg_rating DESC, state LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'bottom', state, avg_rating FROM k ORDER BY avg_rating, state LIMIT 1)""")

OVERALL_RATING_RANK_IN_STATE_SQL = with_warehouse(f"""
SELECT facility_id, state, overall_rating,
    count(*) OVER (PARTITION BY state)::BIGINT AS hospitals_in_state,
    {q.pct_rank('state', 'overall_rating')} AS state_percentile
FROM rated WHERE state IS NOT NULL""")
