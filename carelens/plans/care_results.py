"""What hospitals' care results say over time: by attribute, by state and where they shifted.

All reports start from the current results: one per facility, measure and
period, as the latest release gives it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators import latest_per_group
from carelens.plans.care_quality import MERGE_CARE_RELEASES_SQL, RELEASE_KEY
from carelens.plans.history import FACILITY_HISTORY_SQL, facility_versions
from carelens.plans.warehouse import Warehouse, warehouse, with_warehouse

ATTRIBUTES = ("state", "ownership_group", "overall_rating")
# Fewest results of a stretch between two shifts: a year of quarterly periods.
LEAST_RESULTS = 4
# Divisions whose costs differ by no more than this count as equally good.
COST_TOLERANCE = 1e-6


def current_scores(wh: Warehouse) -> DataFrame:
    """facility_id, measure_id, end_date, score_num and released_at of all current results with a score."""
    rows = wh.timely_released.where("end_date IS NOT NULL")
    latest = rows.groupBy(*RELEASE_KEY).agg(F.max(F.struct("released_at", "sample_num", "score_num")).alias("latest"))
    return latest.select(*RELEASE_KEY, "latest.score_num", "latest.released_at").where("score_num IS NOT NULL")


def care_by_attributes_when_published(spark: SparkSession, root) -> DataFrame:
    """Care results by state, owner and star rating, each under what its hospital was when it was published.

    A hospital that changed hands keeps its earlier results under the earlier
    owner. ``moved_since`` counts results whose hospital has another value
    today. Results meet the few versions of their own facility only; they are
    then counted per combination of attributes before these are taken apart.
    """
    wh = warehouse(spark, root)
    versions = facility_versions(wh)
    newest = Window.partitionBy("facility_id").orderBy(F.col("valid_from").desc_nulls_last())
    versions = versions.select(
        F.col("facility_id").alias("_facility"), "valid_from", "valid_to", *ATTRIBUTES,
        F.first(F.struct(*ATTRIBUTES)).over(newest).alias("_now"),
    )
    valid = (
        (F.col("facility_id") == F.col("_facility"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("released_at")))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("released_at")))
    )
    moved = [(~F.col(a).eqNullSafe(F.col(f"_now.{a}"))).alias(f"_moved_{a}") for a in ATTRIBUTES]
    found = current_scores(wh).join(versions, valid).select("measure_id", "end_date", "score_num", *ATTRIBUTES, *moved)
    cells = found.groupBy("measure_id", "end_date", *ATTRIBUTES, *[f"_moved_{a}" for a in ATTRIBUTES]).agg(
        F.count("*").alias("n"), F.sum("score_num").alias("total")
    )
    each = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("attribute_value"), F.col(f"_moved_{a}").alias("moved")) for a in ATTRIBUTES])
    return cells.select("measure_id", "end_date", "n", "total", F.inline(each)).groupBy("measure_id", "end_date", "attribute", "attribute_value").agg(
        F.sum("n").alias("hospitals"), (F.sum("total") / F.sum("n")).alias("mean_score"), F.sum(F.when(F.col("moved"), F.col("n")).otherwise(0)).alias("moved_since")
    )


def state_measure_estimates(spark: SparkSession, root) -> DataFrame:
    """A figure for every state and care measure, means of few hospitals drawn towards the national mean.

    How far depends on how much of a measure's variation lies between states and
    how much within them, estimated from the groups' sizes, means and variances
    (one-way random effects). Hospitals are aggregated once; the rest works on
    one row per state and measure.
    """
    wh = warehouse(spark, root)
    located = wh.dim.where("state IS NOT NULL").select("facility_id", "state")
    rows = latest_per_group(current_scores(wh).join(located, "facility_id"), ["measure_id"], "end_date")
    states = rows.groupBy("state", "measure_id").agg(
        F.count("*").alias("hospitals"), F.avg("score_num").alias("mean_score"), F.var_pop("score_num").alias("variance"),
        F.min("score_num").alias("low"), F.max("score_num").alias("high"),
    )
    n, mean, all_states = F.col("hospitals"), F.col("mean_score"), Window.partitionBy("measure_id")
    total = F.sum(n).over(all_states)
    measured = states.select(
        "*", total.alias("total"), F.count("*").over(all_states).alias("k"), (F.sum(n * mean).over(all_states) / total).alias("national"),
        F.sum(n * F.col("variance")).over(all_states).alias("within"), F.sum(n * n).over(all_states).alias("squares"),
        (F.min("low").over(all_states) < F.max("high").over(all_states)).alias("varies"),
    )
    within = F.try_divide(F.col("within"), (F.col("total") - F.col("k")).cast("double"))
    spread = F.sum(n * F.pow(mean - F.col("national"), 2)).over(all_states) - (F.col("k") - 1) * within
    between = F.try_divide(spread, F.col("total") - F.col("squares") / F.col("total"))
    estimated = measured.withColumn("w", within).withColumn("b", F.greatest(between, F.lit(0.0)))
    # A missing variance comes from a measure with one state, or one hospital in each.
    weight = F.when(F.col("varies") & between.isNotNull() & F.col("w").isNotNull(), F.try_divide(n * F.col("b"), n * F.col("b") + F.col("w")))
    return estimated.withColumn("weight", F.coalesce(weight, F.lit(0.0))).select(
        "state", "measure_id", "hospitals", "mean_score", "weight",
        (F.col("weight") * mean + (1 - F.col("weight")) * F.col("national")).alias("estimate"),
    )


def stretch_costs(scores: np.ndarray) -> np.ndarray:
    """``costs[i, j]``: squared differences of ``scores[:, i:j]`` from their mean, summed, for every series (row)."""
    series, n = scores.shape
    costs = np.zeros((n + 1, n + 1, series))
    for i in range(n):
        mean, total = np.zeros(series), np.zeros(series)
        for j in range(i, n):
            step = scores[:, j] - mean
            mean = mean + step / (j - i + 1)
            total = total + step * (scores[:, j] - mean)
            costs[i, j + 1] = total
    return costs


def best_cuts(scores: np.ndarray, penalty: np.ndarray) -> list[list[int]]:
    """Where to cut each series (row) so that costs and ``penalty`` per stretch are least.

    ``rest[k][i]`` is the least cost of cutting what follows place i into k
    stretches. Among equally good divisions the fewest stretches win, then the
    earliest cuts; both follow from walking forward within the least cost.
    """
    series, n = scores.shape
    costs = stretch_costs(scores) + penalty
    rest = [None, costs[:, n]]
    for k in range(2, max(n // LEAST_RESULTS, 1) + 1):
        longer = np.full((n + 1, series), np.inf)
        for i in range(n - k * LEAST_RESULTS + 1):
            ends = np.arange(i + LEAST_RESULTS, n - (k - 1) * LEAST_RESULTS + 1)
            longer[i] = (costs[i, ends] + rest[-1][ends]).min(axis=0)
        rest.append(longer)
    totals = np.stack([r[0] for r in rest[1:]])
    limit = totals.min(axis=0) + COST_TOLERANCE
    found = []
    for s in range(series):
        k, at, spent, cuts = 1 + int(np.argmax(totals[:, s] <= limit[s])), 0, 0.0, []
        for left in range(k - 1, 0, -1):
            ends = np.arange(at + LEAST_RESULTS, n - left * LEAST_RESULTS + 1)
            sums = spent + costs[at, ends, s] + rest[left][ends, s]
            # The smallest sum is within the limit but for rounding.
            cut = int(ends[np.argmax(sums <= max(limit[s], sums.min()))])
            spent, at = spent + costs[at, cut, s], cut
            cuts.append(cut)
        found.append(cuts)
    return found


def lasting_result_shifts(spark: SparkSession, root) -> DataFrame:
    """When a hospital's result on a measure shifted for good, with its mean before and after.

    A series of results is cut into stretches of a constant level, as few as its
    ordinary ups and downs allow: every further stretch must lower the squared
    differences by more than the measure's usual change between periods would.
    A series is one facility's results on one measure, a few per year.
    """
    series = current_scores(warehouse(spark, root)).groupBy("facility_id", "measure_id").agg(
        F.sort_array(F.collect_list(F.struct("end_date", "score_num"))).alias("results")
    ).select("facility_id", "measure_id", F.col("results.end_date").alias("dates"), F.col("results.score_num").alias("scores"))
    n = F.size("scores")
    steps = F.zip_with(F.slice("scores", 2, n), F.slice("scores", 1, n - 1), lambda after, before: F.pow(after - before, 2))
    usual = series.where(n > 1).groupBy(F.col("measure_id").alias("_measure")).agg(
        (F.sum(F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)) / F.sum(n - 1) / 2).alias("v")
    )
    long = series.where(n >= 2 * LEAST_RESULTS).join(usual, F.col("measure_id") == F.col("_measure"))
    long = long.select("facility_id", "measure_id", "dates", "scores", (2 * F.col("v") * F.log(n)).alias("penalty"))

    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, penalty = batch.column("scores"), batch.column("penalty").to_numpy()
            starts, values = scores.offsets.to_numpy(), scores.values.to_numpy()
            rows, cuts, before, after = [], [], [], []
            for length in np.unique(np.diff(starts)):
                alike = np.flatnonzero(np.diff(starts) == length)
                block = values[starts[alike][:, None] + np.arange(length)]
                for row, series_scores, places in zip(alike, block, best_cuts(block, penalty[alike]), strict=True):
                    bounds = [0, *places, length]
                    means = [series_scores[i:j].mean() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                    rows += [row] * len(places)
                    cuts += places
                    before += means[:-1]
                    after += means[1:]
            at = pa.array(rows, pa.int64())
            dates = batch.column("dates")
            shift_dates = dates.values.take(pa.array(dates.offsets.to_numpy()[rows] + np.array(cuts, np.int64), pa.int64())) if rows else pa.array([], pa.date32())
            yield pa.RecordBatch.from_pydict({
                "facility_id": batch.column("facility_id").take(at), "measure_id": batch.column("measure_id").take(at),
                "shift_date": shift_dates, "mean_before": pa.array(before, pa.float64()), "mean_after": pa.array(after, pa.float64()),
            })

    return long.mapInArrow(shifted, "facility_id string, measure_id string, shift_date date, mean_before double, mean_after double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CARE_BY_ATTRIBUTES_WHEN_PUBLISHED_SQL = f"""
WITH results AS ({MERGE_CARE_RELEASES_SQL}),
versions AS ({FACILITY_HISTORY_SQL}),
latest AS (SELECT * FROM versions WHERE valid_to IS NULL),
found AS (
    SELECT r.measure_id, r.end_date, r.score_num, v.state, v.ownership_group, v.overall_rating::VARCHAR AS overall_rating,
        l.state AS s, l.ownership_group AS o, l.overall_rating::VARCHAR AS r
    FROM results r JOIN versions v ON r.facility_id = v.facility_id
        AND coalesce(v.valid_from <= r.released_at, true) AND coalesce(v.valid_to > r.released_at, true)
    JOIN latest l ON l.facility_id = v.facility_id
    WHERE r.score_num IS NOT NULL
),
each AS (
    SELECT measure_id, end_date, score_num, 'state' AS attribute, state AS attribute_value, state IS DISTINCT FROM s AS moved FROM found
    UNION ALL SELECT measure_id, end_date, score_num, 'ownership_group', ownership_group, ownership_group IS DISTINCT FROM o FROM found
    UNION ALL SELECT measure_id, end_date, score_num, 'overall_rating', overall_rating, overall_rating IS DISTINCT FROM r FROM found
)
SELECT measure_id, end_date, attribute, attribute_value, count(*)::BIGINT AS hospitals, avg(score_num) AS mean_score,
    count_if(moved)::BIGINT AS moved_since
FROM each GROUP BY measure_id, end_date, attribute, attribute_value"""

STATE_MEASURE_ESTIMATES_SQL = with_warehouse(f"""
WITH results AS ({MERGE_CARE_RELEASES_SQL}),
located AS (
    SELECT r.measure_id, r.end_date, r.score_num, d.state FROM results r JOIN dim_hospital d USING (facility_id)
    WHERE r.score_num IS NOT NULL AND d.state IS NOT NULL
),
latest AS (SELECT * FROM located QUALIFY end_date = max(end_date) OVER (PARTITION BY measure_id)),
spread AS (SELECT *, avg(score_num) OVER (PARTITION BY state, measure_id) AS a, avg(score_num) OVER (PARTITION BY measure_id) AS m FROM latest),
measures AS (
    SELECT measure_id, any_value(m) AS m, count(*) AS total, count(DISTINCT state) AS k, min(score_num) < max(score_num) AS varies,
        sum((score_num - a) ** 2) AS inside, sum((a - m) ** 2) AS outside
    FROM spread GROUP BY measure_id
),
states AS (SELECT state, measure_id, count(*)::BIGINT AS hospitals, avg(score_num) AS mean_score FROM latest GROUP BY ALL),
squares AS (SELECT measure_id, sum(hospitals ** 2) AS squares FROM states GROUP BY measure_id),
variances AS (
    SELECT *, CASE WHEN total > k THEN inside / (total - k) END AS w,
        CASE WHEN total > k AND total > squares / total THEN greatest(0, (outside - (k - 1) * inside / (total - k)) / (total - squares / total)) END AS b
    FROM measures JOIN squares USING (measure_id)
),
weighed AS (
    SELECT state, measure_id, hospitals, mean_score, m,
        CASE WHEN varies AND w IS NOT NULL AND b IS NOT NULL AND hospitals * b + w > 0 THEN hospitals * b / (hospitals * b + w) ELSE 0.0 END AS weight
    FROM states JOIN variances USING (measure_id)
)
SELECT state, measure_id, hospitals, mean_score, weight::DOUBLE AS weight, weight * mean_score + (1 - weight) * m AS estimate FROM weighed""")
