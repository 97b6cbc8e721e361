"""Approximate statistics for very large measures.

Each job replaces an exact operator whose cost grows with the number of
distinct values by a mergeable sketch: partial sketches are built map-side,
merged per group after a shuffle of one sketch per group and partition, and
only the small merged sketches travel further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.timeliness import ED_KEY, ed_rows
from carelens.operators import collapse_duplicates, latest_snapshot
from carelens.plans.warehouse import warehouse

QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Number of evenly spaced quantiles kept per measure to place each score.
PERCENTILE_GRID = 1_000


def approx_measure_quantiles(spark: SparkSession, root, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and 90th percentile of scores per measure and period, rank error <= 1/accuracy."""
    wh = warehouse(spark, root)
    rows = wh.timely.where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull())
    stats = rows.groupBy("measure_id", "end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("score_num", list(QUANTILES), accuracy).alias("q"),
    )
    return stats.select(
        "measure_id", "end_date", "rows",
        *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
    )


def approx_reporting_facilities(spark: SparkSession, root, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct facilities reporting each measure per state and period."""
    wh = warehouse(spark, root)
    rows = wh.timely.where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull()).select(
        "facility_id", "measure_id", "end_date"
    )
    known = rows.join(wh.dim.select("facility_id", "state"), "facility_id")
    return known.groupBy("state", "measure_id", "end_date").agg(
        F.approx_count_distinct("facility_id", rsd).alias("facilities")
    )


def approx_ed_percentile(
    spark: SparkSession, root, grid: int = PERCENTILE_GRID, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate inverted national percentile of each latest ED score.

    Per measure, one sketch yields ``grid`` evenly spaced quantiles and the
    row count n. A score's share of rows strictly below it is estimated by the
    share of grid quantiles below it, then rescaled from n to n - 1 to match
    percent rank. The estimate is off by at most 2/grid plus twice the sketch's
    rank error (0.0022 with the defaults). The quantile table holds one small
    array per measure; AQE broadcasts it once its measured size is known to be
    under the threshold, so every row is scored where it lies, with no shuffle
    of the rows themselves.
    """
    wh = warehouse(spark, root)
    scored = latest_snapshot(ed_rows(wh.timely), "end_date").where(F.col("score_num").isNotNull())
    collapsed = collapse_duplicates(scored, ED_KEY, label="measure_name")
    probabilities = [(k + 1) / grid for k in range(grid)]
    sketches = collapsed.groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("score_num", probabilities, accuracy).alias("_q"),
    )
    joined = collapsed.join(sketches, "measure_id")
    below = F.size(F.filter("_q", lambda x: x < F.col("score_num"))) / F.lit(float(grid))
    pct = F.when(F.col("_n") > 1, F.least(F.lit(1.0), below * F.col("_n") / (F.col("_n") - 1))).otherwise(F.lit(0.0))
    return joined.select(
        "facility_id", "measure_id", "score_num", "sample_num", (F.lit(1.0) - pct).alias("approx_perf_percentile")
    )
