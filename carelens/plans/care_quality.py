"""Timely-care data quality, snapshots, peer percentiles and trends.

These reports work on the typed timely-care fact across all conditions and
periods. Peers are always "the same measure in the same period".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import parse_decimal, parse_iso_date, rnd, strip_line_breaks, trim_spaces, utc_day
from carelens.operators import (
    collapse_duplicates,
    composite_index,
    group_stats,
    latest_per_group,
    latest_snapshot,
    peer_percentile,
)
from carelens.plans import sqltext as q
from carelens.plans.timeliness import ED_CONDITION
from carelens.plans.warehouse import TIMELY_COLUMNS, publish_root, warehouse, with_warehouse
from carelens.sources.versioned import commit_version, read_current, unused_version

COLLAPSE_KEY = ["facility_id", "measure_id", "score_num", "sample_num", "end_date"]
LATE_AFTER_DAYS = 180
DEFAULT_AS_OF = "2024-06-30 00:00:00"


def _scored(timely: DataFrame) -> DataFrame:
    return timely.where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull())


def collapse_duplicate_care_rows(spark: SparkSession, root) -> DataFrame:
    """One row per (facility, measure, score, sample, end date), with the greatest name."""
    wh = warehouse(spark, root)
    return collapse_duplicates(wh.by_facility(wh.timely, "care_measures"), COLLAPSE_KEY, label="measure_name", copies="copies")


def latest_care_snapshot(spark: SparkSession, root) -> DataFrame:
    """All fact rows of the single latest period; repeats and NULL scores kept."""
    wh = warehouse(spark, root)
    return latest_snapshot(wh.timely, "end_date").select(*TIMELY_COLUMNS)


def latest_per_measure_snapshot(spark: SparkSession, root) -> DataFrame:
    """Every row at its own measure's latest period, so older cycles keep theirs."""
    wh = warehouse(spark, root)
    return latest_per_group(wh.timely, ["measure_id"], "end_date").select(
        "facility_id", "measure_id", "score_num", "sample_num", "end_date"
    )


def national_peer_percentile(spark: SparkSession, root) -> DataFrame:
    """Percent rank of every scored row among the same measure and period."""
    wh = warehouse(spark, root)
    rows = _scored(wh.timely).select("facility_id", "measure_id", "end_date", "score_num")
    ranked = peer_percentile(rows, ["measure_id", "end_date"], "score_num", out="percentile")
    return ranked.withColumn("inverted_percentile", F.lit(1.0) - F.col("percentile"))


def facility_composite_index(spark: SparkSession, root) -> DataFrame:
    """Composite index per facility and period from inverted peer percentiles."""
    return composite_index(
        national_peer_percentile(spark, root), ["facility_id", "end_date"], "measure_id", "inverted_percentile",
        "score_num",
    )


def measure_group_stats(spark: SparkSession, root, min_n: int = 15) -> DataFrame:
    """Rows, mean, spread and greatest name per measure and period, groups of ``min_n`` or more."""
    wh = warehouse(spark, root)
    stats = group_stats(_scored(wh.timely), ["measure_id", "end_date"], "score_num", min_n, label="measure_name")
    return stats.select("measure_id", "end_date", "measure_name", "rows", "mean_score", "stddev_score")


def conflicting_care_rows(spark: SparkSession, root) -> DataFrame:
    """(facility, measure, period) triples holding two or more different (score, sample) pairs.

    Two partial aggregations: distinct pairs per triple first, then the count
    of pairs, so no triple's rows ever gather in one place.
    """
    wh = warehouse(spark, root)
    dated = wh.timely.where(F.col("end_date").isNotNull())
    pairs = dated.groupBy("facility_id", "measure_id", "end_date", "score_num", "sample_num").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_triple = pairs.groupBy("facility_id", "measure_id", "end_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_triple.where(F.col("variants") >= 2)


def care_value_profile(spark: SparkSession, root) -> DataFrame:
    """How raw scores, samples and dates parse, per measure."""
    wh = warehouse(spark, root)
    raw = wh.raw("care_measures")
    score = trim_spaces("score")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    not_available = score == "Not Available"
    blank = F.col("score").isNull() | (score == "")
    numeric = parse_decimal("score").isNotNull()
    profile = raw.groupBy(trim_spaces("measure_id").alias("measure_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(not_available).alias("not_available"),
        n(blank).alias("blank_score"),
        n(numeric).alias("numeric_score"),
        n(parse_iso_date(strip_line_breaks(F.col("end_date"))).isNull()).alias("bad_end_date"),
        n(F.col("end_date").rlike("[\r\n]")).alias("line_break_end_date"),
    )
    other = F.col("rows") - F.col("not_available") - F.col("blank_score") - F.col("numeric_score")
    return profile.select(
        "measure_id", "rows", "not_available", "blank_score", "numeric_score", other.alias("other_score"),
        "bad_end_date", "line_break_end_date",
    )


def facility_measure_coverage(spark: SparkSession, root) -> DataFrame:
    """Distinct measures with a numeric score per known facility and condition, latest period."""
    wh = warehouse(spark, root)
    latest = latest_snapshot(wh.timely, "end_date").where(F.col("score_num").isNotNull())
    known = latest.join(wh.dim.select("facility_id"), "facility_id", "left_semi")
    return known.groupBy("facility_id", "condition").agg(
        F.count_distinct("measure_id").alias("measures"), F.count(F.lit(1)).alias("rows")
    )


def measure_catalog_check(spark: SparkSession, root) -> DataFrame:
    """Measures seen in the extract against the measure catalog.

    The extract side is joined to the catalog and aggregated per measure; AQE
    broadcasts the catalog when its measured size is under the broadcast
    threshold and keeps a sort-merge join otherwise. The outer join then pairs
    two tables of one row per measure.
    """
    wh = warehouse(spark, root)
    catalog = wh.catalog.select("measure_id", F.col("condition").alias("catalog_condition"))
    care = wh.raw("care_measures").select(
        trim_spaces("measure_id").alias("measure_id"), trim_spaces("condition").alias("condition")
    )
    mismatch = F.col("catalog_condition").isNotNull() & (F.col("condition") != F.col("catalog_condition"))
    seen = (
        care.join(catalog, "measure_id", "left")
        .groupBy("measure_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(mismatch, 1).otherwise(0)).cast("bigint").alias("condition_mismatch_rows"),
        )
        .withColumn("in_extract", F.lit(True))
    )
    listed = catalog.select("measure_id").distinct().withColumn("in_catalog", F.lit(True))
    both = seen.join(listed, "measure_id", "full_outer")
    return both.select(
        "measure_id",
        F.coalesce("in_extract", F.lit(False)).alias("in_extract"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("condition_mismatch_rows", F.lit(0)).cast("bigint").alias("condition_mismatch_rows"),
    )


def late_release_report(spark: SparkSession, root, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Measure periods with rows published more than ``late_after_days`` after the period end."""
    wh = warehouse(spark, root)
    rows = wh.raw("care_measures").select(
        trim_spaces("measure_id").alias("measure_id"),
        parse_iso_date(strip_line_breaks(F.col("end_date"))).alias("end_date"),
        "released_at",
    ).where(F.col("end_date").isNotNull())
    lag = F.datediff(utc_day("released_at"), F.col("end_date"))
    grouped = rows.withColumn("lag_days", lag).groupBy("measure_id", "end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("lag_days") > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
    return grouped.where(F.col("late_rows") >= 1)


def care_snapshot_as_of(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The timely-care fact as published by ``as_of`` (UTC), for reproducible reruns.

    ``released_at`` is a plain comparison, so the filter reaches the Parquet
    reader and row groups published later are skipped.
    """
    wh = warehouse(spark, root)
    cutoff = F.to_timestamp(F.lit(f"{as_of}Z"), "yyyy-MM-dd HH:mm:ssX")
    return wh.timely_released.where(F.col("released_at") <= cutoff)


RELEASE_KEY = ["facility_id", "measure_id", "end_date"]


def merge_care_releases(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """One current result per facility, measure and period; the latest release wins whole.

    With a ``target``, the extract is merged into the table already there; the
    order of merges doesn't matter and a release merged twice counts once.
    Without one, the table beside the published ones is built anew. It keeps
    the release times of each key, a handful.
    """
    rows = warehouse(spark, root).timely_released.where(F.col("end_date").isNotNull())
    merged = rows.groupBy(*RELEASE_KEY).agg(
        F.max(F.struct("released_at", "sample_num", "score_num")).alias("latest"), F.collect_set("released_at").alias("times")
    )
    path = target or f"{publish_root(spark, root)}/care_releases"
    before = read_current(spark, path, merged.schema) if target else None
    if before is not None:
        merged = before.unionByName(merged).groupBy(*RELEASE_KEY).agg(
            F.max("latest").alias("latest"), F.array_distinct(F.flatten(F.collect_list("times"))).alias("times")
        )
    current = commit_version(merged, path, unused_version(spark, path))
    return current.select(
        *RELEASE_KEY, "latest.score_num", "latest.sample_num", "latest.released_at",
        F.size("times").cast("bigint").alias("releases"), F.array_min("times").alias("first_released_at"),
    )


def measure_score_trend(spark: SparkSession, root) -> DataFrame:
    """Each period's score per facility and measure and its change from the previous period.

    Triples with conflicting collapsed rows are left out. The window is keyed
    by (facility, measure), a dozen periods at most, so no partition grows
    with the data.
    """
    collapsed = collapse_duplicate_care_rows(spark, root)
    scored = collapsed.where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull())
    single = (
        scored.groupBy("facility_id", "measure_id", "end_date")
        .agg(F.count(F.lit(1)).alias("n"), F.first("score_num").alias("score_num"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    w = Window.partitionBy("facility_id", "measure_id").orderBy("end_date")
    return single.select(
        "facility_id",
        "measure_id",
        "end_date",
        "score_num",
        F.lag("end_date").over(w).alias("previous_end_date"),
        (F.col("score_num") - F.lag("score_num").over(w)).alias("change"),
    )


def measure_score_outliers(spark: SparkSession, root, threshold: float = 3.0) -> DataFrame:
    """Collapsed latest scores at least ``threshold`` standard deviations from their measure mean.

    A measure whose newest period is wholly suppressed has no latest scores.
    """
    wh = warehouse(spark, root)
    collapsed = collapse_duplicate_care_rows(spark, wh)
    latest = latest_per_group(collapsed, ["measure_id"], "end_date").where(F.col("score_num").isNotNull())
    stats = latest.groupBy("measure_id").agg(F.avg("score_num").alias("mu"), F.stddev_samp("score_num").alias("sd"))
    z = F.when(F.col("sd") > 0, (F.col("score_num") - F.col("mu")) / F.col("sd"))
    scored = latest.join(stats, "measure_id").withColumn("z_score", z).where(F.abs("z_score") >= threshold)
    return scored.join(wh.dim.select("facility_id", "state"), "facility_id", "left").select(
        "facility_id", "state", "measure_id", "end_date", "score_num", "z_score"
    )


def suppression_rate_by_state(spark: SparkSession, root) -> DataFrame:
    """Share of known facilities whose result is suppressed or missing, per state, measure and period.

    Aggregated in two steps, per facility first and then per group, so the
    distinct counts need no per-group sets.
    """
    wh = warehouse(spark, root)
    score = F.lower(trim_spaces("score"))
    reported = ~(F.col("score").isNull() | (score == "") | (score == "not available"))
    rows = wh.raw("care_measures").select(
        trim_spaces("facility_id").alias("facility_id"),
        trim_spaces("measure_id").alias("measure_id"),
        parse_iso_date(strip_line_breaks(F.col("end_date"))).alias("end_date"),
        reported.alias("reported"),
    ).where(F.col("end_date").isNotNull())
    known = wh.by_facility(rows, "care_measures").join(wh.dim.select("facility_id", "state"), "facility_id")
    per_facility = known.groupBy("state", "measure_id", "end_date", "facility_id").agg(
        F.max(F.col("reported").cast("int")).alias("reported")
    )
    grouped = per_facility.groupBy("state", "measure_id", "end_date").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("reported").cast("bigint").alias("reported_facilities"),
    )
    rate = rnd(F.lit(1.0) - F.col("reported_facilities") / F.col("facilities"), 4)
    return grouped.withColumn("suppression_rate", rate)


def ed_service_consistency(spark: SparkSession, root) -> DataFrame:
    """Hospitals whose emergency-services flag contradicts their ED reporting."""
    wh = warehouse(spark, root)
    is_ed = F.col("condition") == ED_CONDITION
    per_facility = wh.timely.groupBy("facility_id").agg(
        F.sum(F.when(is_ed & F.col("score_num").isNotNull(), 1).otherwise(0)).cast("bigint").alias("ed_rows"),
        F.max(F.when(is_ed, 1).otherwise(0)).alias("any_ed"),
    )
    flagged = wh.dim.where(F.col("has_emergency_services").isNotNull()).select(
        "facility_id", "state", "has_emergency_services"
    )
    joined = flagged.join(per_facility, "facility_id", "left")
    ed_rows = F.coalesce("ed_rows", F.lit(0)).cast("bigint")
    any_ed = F.coalesce("any_ed", F.lit(0)) == 1
    kind = F.when(~F.col("has_emergency_services") & (ed_rows > 0), F.lit("flag_no_but_reports")).when(
        F.col("has_emergency_services") & ~any_ed, F.lit("flag_yes_but_silent")
    )
    return (
        joined.select("facility_id", "state", "has_emergency_services", kind.alias("kind"), ed_rows.alias("ed_rows"))
        .where(F.col("kind").isNotNull())
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

COLLAPSE_DUPLICATE_CARE_ROWS_SQL = with_warehouse("""
SELECT facility_id, measure_id, score_num, sample_num, end_date, max(measure_name) AS measure_name,
    count(*)::BIGINT AS copies
FROM fact_timely_care GROUP BY facility_id, measure_id, score_num, sample_num, end_date""")

LATEST_CARE_SNAPSHOT_SQL = with_warehouse("""
SELECT * FROM fact_timely_care WHERE end_date = (SELECT max(end_date) FROM fact_timely_care)""")

LATEST_PER_MEASURE_SNAPSHOT_SQL = with_warehouse("""
WITH l AS (SELECT measure_id, max(end_date) AS d FROM fact_timely_care
    WHERE measure_id IS NOT NULL AND end_date IS NOT NULL GROUP BY 1)
SELECT f.facility_id, f.measure_id, f.score_num, f.sample_num, f.end_date
FROM fact_timely_care f JOIN l ON l.measure_id = f.measure_id AND l.d = f.end_date""")

_PEER_CTE = f"""
WITH pp AS (
    SELECT facility_id, measure_id, end_date, score_num,
        {q.pct_rank('measure_id, end_date', 'score_num')} AS percentile
    FROM fact_timely_care WHERE score_num IS NOT NULL AND end_date IS NOT NULL
)"""

NATIONAL_PEER_PERCENTILE_SQL = with_warehouse(_PEER_CTE + """
SELECT *, 1.0 - percentile AS inverted_percentile FROM pp""")

FACILITY_COMPOSITE_INDEX_SQL = with_warehouse(_PEER_CTE + f"""
SELECT facility_id, end_date, count(DISTINCT measure_id)::BIGINT AS measures,
    {q.rnd('avg(1.0 - percentile)', 4)} AS composite_index, {q.rnd('avg(score_num)', 2)} AS mean_score
FROM pp GROUP BY 1, 2""")

MEASURE_GROUP_STATS_SQL = with_warehouse(f"""
SELECT measure_id, end_date, max(measure_name) AS measure_name, count(*)::BIGINT AS rows,
    {q.rnd('avg(score_num)', 2)} AS mean_score, {q.rnd('stddev_samp(score_num)', 2)} AS stddev_score
FROM fact_timely_care WHERE score_num IS NOT NULL AND end_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 15""")

CONFLICTING_CARE_ROWS_SQL = with_warehouse("""
WITH p AS (SELECT facility_id, measure_id, end_date, score_num, sample_num, count(*) AS n
    FROM fact_timely_care WHERE end_date IS NOT NULL GROUP BY ALL)
SELECT facility_id, measure_id, end_date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS variants
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 2""")

CARE_VALUE_PROFILE_SQL = f"""
SELECT {q.trimmed('measure_id')} AS measure_id, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE {q.trimmed('score')} = 'Not Available')::BIGINT AS not_available,
    count(*) FILTER (WHERE score IS NULL OR {q.trimmed('score')} = '')::BIGINT AS blank_score,
    count(*) FILTER (WHERE {q.decimal('score')} IS NOT NULL)::BIGINT AS numeric_score,
    (count(*) - count(*) FILTER (WHERE {q.trimmed('score')} = 'Not Available')
        - count(*) FILTER (WHERE score IS NULL OR {q.trimmed('score')} = '')
        - count(*) FILTER (WHERE {q.decimal('score')} IS NOT NULL))::BIGINT AS other_score,
    count(*) FILTER (WHERE {q.iso_date(q.no_breaks('end_date'))} IS NULL)::BIGINT AS bad_end_date,
    count(*) FILTER (WHERE contains(end_date, chr(13)) OR contains(end_date, chr(10)))::BIGINT AS line_break_end_date
FROM care_measures GROUP BY 1"""

FACILITY_MEASURE_COVERAGE_SQL = with_warehouse("""
SELECT facility_id, condition, count(DISTINCT measure_id)::BIGINT AS measures, count(*)::BIGINT AS rows
FROM fact_timely_care
WHERE score_num IS NOT NULL AND end_date = (SELECT max(end_date) FROM fact_timely_care)
  AND facility_id IN (SELECT facility_id FROM dim_hospital)
GROUP BY 1, 2""")

MEASURE_CATALOG_CHECK_SQL = f"""
WITH care AS (SELECT {q.trimmed('measure_id')} AS measure_id, {q.trimmed('condition')} AS condition FROM care_measures),
seen AS (
    SELECT c.measure_id, count(*)::BIGINT AS rows,
        count(*) FILTER (WHERE m.condition IS NOT NULL AND c.condition <> m.condition)::BIGINT AS mism
    FROM care c LEFT JOIN measure_catalog m USING (measure_id) GROUP BY 1
)
SELECT coalesce(s.measure_id, m.measure_id) AS measure_id, s.measure_id IS NOT NULL AS in_extract,
    m.measure_id IS NOT NULL AS in_catalog, coalesce(s.rows, 0)::BIGINT AS rows,
    coalesce(s.mism, 0)::BIGINT AS condition_mismatch_rows
FROM seen s FULL OUTER JOIN measure_catalog m ON m.measure_id = s.measure_id"""

LATE_RELEASE_REPORT_SQL = f"""
WITH r AS (
    SELECT {q.trimmed('measure_id')} AS measure_id, {q.iso_date(q.no_breaks('end_date'))} AS end_date,
        CAST(timezone('UTC', released_at) AS DATE) AS rel_day
    FROM care_measures
), l AS (SELECT *, date_diff('day', end_date, rel_day) AS lag_days FROM r WHERE end_date IS NOT NULL)
SELECT measure_id, end_date, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS})::BIGINT AS late_rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2 HAVING count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) >= 1"""

CARE_SNAPSHOT_AS_OF_SQL = with_warehouse(f"""
SELECT facility_id, condition, measure_id, measure_name, score_num, sample_num, start_date, end_date,
    end_date_strict, released_at
FROM timely_released WHERE released_at <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00'""")

MEASURE_SCORE_TREND_SQL = with_warehouse("""
WITH c AS (SELECT facility_id, measure_id, score_num, sample_num, end_date FROM fact_timely_care
    WHERE score_num IS NOT NULL AND end_date IS NOT NULL GROUP BY ALL),
s AS (SELECT facility_id, measure_id, end_date, min(score_num) AS score_num FROM c GROUP BY 1, 2, 3 HAVING count(*) = 1)
SELECT facility_id, measure_id, end_date, score_num,
    lag(end_date) OVER (PARTITION BY facility_id, measure_id ORDER BY end_date) AS previous_end_date,
    score_num - lag(score_num) OVER (PARTITION BY facility_id, measure_id ORDER BY end_date) AS change
FROM s""")

MEASURE_SCORE_OUTLIERS_SQL = with_warehouse("""
WITH c AS (SELECT facility_id, measure_id, score_num, sample_num, end_date FROM fact_timely_care GROUP BY ALL),
l AS (SELECT measure_id, max(end_date) AS d FROM c WHERE end_date IS NOT NULL AND measure_id IS NOT NULL GROUP BY 1),
r AS (SELECT c.* FROM c JOIN l ON l.measure_id = c.measure_id AND l.d = c.end_date WHERE c.score_num IS NOT NULL),
s AS (SELECT measure_id, avg(score_num) AS mu, stddev_samp(score_num) AS sd FROM r GROUP BY 1),
z AS (SELECT r.*, CASE WHEN s.sd > 0 THEN (r.score_num - s.mu) / s.sd END AS z_score FROM r JOIN s USING (measure_id))
SELECT z.facility_id, d.state, z.measure_id, z.end_date, z.score_num, z.z_score
FROM z LEFT JOIN dim_hospital d USING (facility_id) WHERE abs(z.z_score) >= 3""")

SUPPRESSION_RATE_BY_STATE_SQL = with_warehouse(f"""
WITH r AS (
    SELECT {q.trimmed('facility_id')} AS facility_id, {q.trimmed('measure_id')} AS measure_id,
        {q.iso_date(q.no_breaks('end_date'))} AS end_date,
        NOT (score IS NULL OR {q.trimmed('score')} = '' OR lower({q.trimmed('score')}) = 'not available') AS reported
    FROM care_measures
), k AS (SELECT r.*, d.state FROM r JOIN dim_hospital d USING (facility_id) WHERE r.end_date IS NOT NULL),
g AS (SELECT state, measure_id, end_date, count(DISTINCT facility_id)::BIGINT AS facilities,
        count(DISTINCT facility_id) FILTER (WHERE reported)::BIGINT AS reported_facilities
    FROM k GROUP BY 1, 2, 3)
SELECT *, {q.rnd('1.0 - reported_facilities / facilities', 4)} AS suppression_rate FROM g""")

ED_SERVICE_CONSISTENCY_SQL = with_warehouse(f"""
WITH e AS (
    SELECT facility_id,
        count(*) FILTER (WHERE condition = '{ED_CONDITION}' AND score_num IS NOT NULL)::BIGINT AS ed_rows,
        count(*) FILTER (WHERE condition = '{ED_CONDITION}') AS any_ed
    FROM fact_timely_care GROUP BY 1
), j AS (
    SELECT d.facility_id, d.state, d.has_emergency_services, coalesce(e.ed_rows, 0)::BIGINT AS ed_rows,
        coalesce(e.any_ed, 0) AS any_ed
    FROM dim_hospital d LEFT JOIN e USING (facility_id) WHERE d.has_emergency_services IS NOT NULL
)
SELECT facility_id, state, has_emergency_services,
    CASE WHEN NOT has_emergency_services AND ed_rows > 0 THEN 'flag_no_but_reports'
         WHEN has_emergency_services AND any_ed = 0 THEN 'flag_yes_but_silent' END AS kind, ed_rows
FROM j
WHERE (NOT has_emergency_services AND ed_rows > 0) OR (has_emergency_services AND any_ed = 0)""")

MERGE_CARE_RELEASES_SQL = with_warehouse("""
SELECT facility_id, measure_id, end_date, score_num, sample_num, released_at,
    (SELECT count(DISTINCT r.released_at) FROM timely_released r WHERE r.facility_id IS NOT DISTINCT FROM t.facility_id
        AND r.measure_id = t.measure_id AND r.end_date = t.end_date)::BIGINT AS releases,
    min(released_at) OVER (PARTITION BY facility_id, measure_id, end_date) AS first_released_at
FROM timely_released t WHERE end_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, end_date
    ORDER BY released_at DESC NULLS LAST, sample_num DESC NULLS LAST, score_num DESC NULLS LAST) = 1""")
