"""Emergency-department timeliness: peer percentiles, composite indexes and rollups.

The ED index of a hospital is the mean, over its ED measures other than the
volume band ``EDV``, of the inverted national percentile of its score at the
latest reporting period: the lowest score of a measure scores 1.0. Lower is
treated as better for every measure and ``avg_ed_minutes`` averages every
included score, so it mixes minutes with percents; ``direction_aware_ed_index``
is the variant that honours each measure's direction.

The reports look alike but differ on purpose in scope, de-duplication and the
end-date reading:

==========================  ======================  ================  =============  =========
report                      rows analysed           latest date over  collapse key   end date
==========================  ======================  ================  =============  =========
ed_hospital_index / view    ED without EDV          same rows         + sample       CR/LF cut
ed_state_index              ED without EDV          ED with EDV       none           CR/LF cut
latest_measure_detail       all conditions          whole fact        + condition,   strict
                                                                      sample, start
state_measure_stats         all conditions          whole fact        score only     strict
within_state_percentile     all conditions          whole fact        none           strict
ownership_measure_stats     one condition           that condition    + condition    strict
==========================  ======================  ================  =============  =========

Filters on the latest date and on a present score run before each collapse:
both columns are part of every collapse key, so the result is the same and
the shuffle carries one period instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rnd
from carelens.operators import collapse_duplicates, composite_index, group_stats, latest_snapshot, peer_percentile
from carelens.operators.ranking import top_k_per_group
from carelens.plans import sqltext as q
from carelens.plans.ratings import state_extremes
from carelens.plans.warehouse import Warehouse, warehouse, with_warehouse
from carelens.sources.versioned import stage_table

ED_CONDITION = "Emergency Department"
VOLUME_MEASURE = "EDV"
MINUTES_UNIT = "minutes"

ED_KEY = ["facility_id", "measure_id", "score_num", "sample_num", "end_date"]


def ed_rows(timely: DataFrame) -> DataFrame:
    """ED rows without the volume band (exact, case-sensitive match)."""
    return timely.where((F.col("condition") == ED_CONDITION) & (F.col("measure_id") != VOLUME_MEASURE))


def latest_ed_rows(timely: DataFrame) -> DataFrame:
    """Collapsed ED rows at the latest ED date with a score."""
    scored = latest_snapshot(ed_rows(timely), "end_date").where(F.col("score_num").isNotNull())
    return collapse_duplicates(scored, ED_KEY, label="measure_name")


def typed_ed_rows(wh: Warehouse) -> DataFrame:
    """``latest_ed_rows`` for reports that read them several times.

    Typing the raw care text costs more than all that follows, so from an
    extract the latest rows are typed once and kept in the shared checkpoint
    folder. An opened warehouse holds typed rows, partitioned by period.
    """
    rows = latest_ed_rows(wh.timely)
    shared = wh.spark.conf.get("spark.checkpoint.dir", None)
    return rows if wh.releases or not shared else stage_table(rows, f"{shared.rstrip('/')}/latest-ed-rows")


def ranked_ed_rows(timely: DataFrame, method: str = "counts") -> DataFrame:
    """The latest ED rows with ``perf_percentile``."""
    return rank_ed_rows(latest_ed_rows(timely), method)


def rank_ed_rows(latest: DataFrame, method: str = "counts") -> DataFrame:
    """Add ``perf_percentile``. Facilities missing from the dimension rank too; callers drop them later."""
    return peer_percentile(latest, ["measure_id"], "score_num", out="perf_percentile", invert=True, method=method)


def measure_rollup(rows: DataFrame, *more: Column) -> DataFrame:
    """Name, row count, mean and spread of the scores of each measure."""
    return rows.groupBy("measure_id").agg(
        F.max("measure_name").alias("measure_name"),
        F.count(F.lit(1)).alias("hospitals_reporting_measure"),
        rnd(F.avg("score_num"), 2).alias("measure_avg_score"),
        rnd(F.stddev_samp("score_num"), 2).alias("measure_stddev_score"),
        *more,
    )


def hospital_rollup(ranked: DataFrame) -> DataFrame:
    return composite_index(
        ranked,
        ["facility_id"],
        "measure_id",
        "perf_percentile",
        "score_num",
        measures_name="ed_measures_included",
        index_name="ed_performance_index",
        value_name="avg_ed_minutes",
    )


HOSPITAL_INDEX_COLUMNS = (
    "facility_id",
    "facility_name",
    "city_town",
    "state",
    "county_parish",
    "hospital_type_group",
    "ownership_group",
    "ed_measures_included",
    "ed_performance_index",
    "avg_ed_minutes",
)


def ed_hospital_index_unsorted(spark: SparkSession, root, method: str = "counts") -> DataFrame:
    wh = warehouse(spark, root)
    rollup = hospital_rollup(ranked_ed_rows(wh.timely, method))
    return rollup.join(wh.dim, "facility_id").select(*HOSPITAL_INDEX_COLUMNS)


def ed_hospital_index(spark: SparkSession, root) -> DataFrame:
    """Composite ED index per hospital, best first."""
    return ed_hospital_index_unsorted(spark, root).orderBy(
        F.col("ed_performance_index").desc(), F.col("avg_ed_minutes").asc(), F.col("facility_id")
    )


def ed_state_index(spark: SparkSession, root) -> DataFrame:
    """Unweighted state mean of hospital ED indexes.

    Unlike ``ed_hospital_index``, repeated rows are not collapsed and the
    latest date is taken over all ED rows, the volume band included.
    """
    wh = warehouse(spark, root)
    ed_all = wh.timely.where(F.col("condition") == ED_CONDITION)
    rows = latest_snapshot(ed_rows(wh.timely), "end_date", scope=ed_all).where(F.col("score_num").isNotNull())
    ranked = peer_percentile(rows, ["measure_id"], "score_num", out="perf_percentile", invert=True)
    per_hospital = ranked.groupBy("facility_id").agg(rnd(F.avg("perf_percentile"), 4).alias("idx"))
    return (
        per_hospital.join(wh.dim.select("facility_id", "state"), "facility_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("hospitals"),
            rnd(F.avg("idx"), 4).alias("avg_state_ed_performance_index"),
        )
        .orderBy(F.col("avg_state_ed_performance_index").desc(), F.col("state"))
    )


def ed_performance_unified(spark: SparkSession, root) -> DataFrame:
    """Reporting view: one row per ranked ED observation with three rollups repeated.

    Hospital and measure rollups come from all ranked rows (orphans included);
    the state rollup weights each hospital by its number of ranked rows. The
    measure and state rollups are a row per measure and per state, so their
    joins are broadcasts.
    """
    wh = warehouse(spark, root)
    ranked = rank_ed_rows(typed_ed_rows(wh))
    hospital = hospital_rollup(ranked)
    measure = measure_rollup(ranked)
    rows = ranked.drop("measure_name").join(wh.dim, "facility_id").join(hospital, "facility_id")
    state = rows.groupBy("state").agg(
        F.count_distinct("facility_id").alias("state_hospitals"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_state_ed_performance_index"),
    )
    return rows.join(state, "state").join(measure, "measure_id").select(
        "facility_id",
        "facility_name",
        "city_town",
        "state",
        "county_parish",
        "hospital_type_group",
        "ownership_group",
        "has_emergency_services",
        "measure_id",
        "measure_name",
        "score_num",
        "sample_num",
        "end_date",
        "perf_percentile",
        "ed_measures_included",
        "ed_performance_index",
        "avg_ed_minutes",
        "state_hospitals",
        "avg_state_ed_performance_index",
        "hospitals_reporting_measure",
        "measure_avg_score",
        "measure_stddev_score",
    )


def ed_state_extremes(spark: SparkSession, root) -> DataFrame:
    """Best and worst state on the reporting view's row-weighted index.

    A hospital counts in its state once for each of its ranked rows. Their
    number beside its index gives that without the view's rows.
    """
    wh = warehouse(spark, root)
    hospitals = rank_ed_rows(typed_ed_rows(wh)).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("rows"), rnd(F.avg("perf_percentile"), 4).alias("ed_performance_index")
    )
    weighted = F.sum(F.col("rows") * F.col("ed_performance_index")) / F.sum("rows")
    states = hospitals.join(wh.dim.select("facility_id", "state"), "facility_id").groupBy("state").agg(rnd(weighted, 4).alias("avg_state_ed_performance_index"))
    return state_extremes(states, "state", "avg_state_ed_performance_index")


def ed_index_by_type_ownership(spark: SparkSession, root) -> DataFrame:
    """Mean hospital ED index per type and ownership group, each hospital once."""
    return ed_hospital_index_unsorted(spark, root).groupBy("hospital_type_group", "ownership_group").agg(
        F.count(F.lit(1)).alias("hospitals"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_ed_performance_index"),
    )


def ed_measure_variation(spark: SparkSession, root) -> DataFrame:
    """ED measures by how much their scores vary across hospitals.

    The same measures and figures as in ``ed_performance_unified``: all latest
    rows count, and a measure needs one hospital with a known state. That takes
    neither percentiles nor the other rollups.
    """
    wh = warehouse(spark, root)
    located = wh.dim.where(F.col("state").isNotNull()).select("facility_id", F.lit(True).alias("is_located"))
    rows = latest_ed_rows(wh.timely).join(located, "facility_id", "left")
    return (
        measure_rollup(rows, F.max("is_located").alias("is_located"))
        .where("is_located")
        .drop("is_located")
        .orderBy(F.col("measure_stddev_score").desc_nulls_last(), F.col("measure_id"))
    )


def ed_national_kpi(spark: SparkSession, root) -> DataFrame:
    """National ED index and mean ED score, each hospital once (units mixed)."""
    return ed_hospital_index_unsorted(spark, root).agg(
        F.count(F.lit(1)).alias("hospitals"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_ed_performance_index"),
        rnd(F.avg("avg_ed_minutes"), 2).alias("avg_ed_minutes"),
    )


def ed_index_spread_by_state(spark: SparkSession, root) -> DataFrame:
    """How far hospital ED indexes spread inside each state, each hospital once.

    A state mean hides whether a state's hospitals are alike or far apart;
    the sample deviation, lowest and highest index show the within-state
    variation. A state with one hospital has a NULL deviation.
    """
    hospitals = ed_hospital_index_unsorted(spark, root)
    return hospitals.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_ed_performance_index"),
        rnd(F.stddev_samp("ed_performance_index"), 4).alias("stddev_ed_performance_index"),
        F.min("ed_performance_index").alias("min_ed_performance_index"),
        F.max("ed_performance_index").alias("max_ed_performance_index"),
    ).orderBy(F.col("stddev_ed_performance_index").desc_nulls_last(), F.col("state"))


def ed_minutes_by_type(spark: SparkSession, root) -> DataFrame:
    """Latest ED waiting times per hospital type and measure: count, mean, spread and range.

    Only the catalog's minutes measures take part, so every figure is in
    minutes, unlike ``avg_ed_minutes`` of the index, which mixes in percents.
    The latest date is that of all ED rows without the volume band, as for
    the hospital index. Exact duplicate rows collapse, and a hospital with
    two different scores for a measure at that date counts once, with their
    mean. Hospitals missing from the dimension drop out.

    The catalog is a fixed list of measures, so its semi join and the
    dimension join are broadcasts once AQE has measured them; both
    aggregations combine map-side before their shuffles.
    """
    wh = warehouse(spark, root)
    minutes = wh.catalog.where(F.col("unit") == MINUTES_UNIT).select("measure_id")
    latest = latest_snapshot(ed_rows(wh.timely), "end_date").where(F.col("score_num").isNotNull())
    timed = latest.join(minutes, "measure_id", "left_semi")
    collapsed = collapse_duplicates(timed, ED_KEY, label="measure_name")
    typed = collapsed.join(wh.dim.select("facility_id", "hospital_type_group"), "facility_id")
    per_hospital = typed.groupBy("hospital_type_group", "measure_id", "facility_id").agg(
        F.max("measure_name").alias("measure_name"), F.avg("score_num").alias("minutes")
    )
    return per_hospital.groupBy("hospital_type_group", "measure_id").agg(
        F.max("measure_name").alias("measure_name"),
        F.count(F.lit(1)).alias("hospitals_reporting"),
        rnd(F.avg("minutes"), 2).alias("avg_minutes"),
        rnd(F.stddev_samp("minutes"), 2).alias("stddev_minutes"),
        rnd(F.min("minutes"), 2).alias("min_minutes"),
        rnd(F.max("minutes"), 2).alias("max_minutes"),
    ).orderBy("measure_id", "hospital_type_group")


def county_ed_index(spark: SparkSession, root) -> DataFrame:
    """Mean hospital ED index per state and county, with the best hospital of each."""
    hospitals = ed_hospital_index_unsorted(spark, root)
    best = F.min(F.struct((-F.col("ed_performance_index")).alias("k"), F.col("facility_id").alias("f")))
    return hospitals.groupBy("state", "county_parish").agg(
        F.count(F.lit(1)).alias("hospitals"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_ed_performance_index"),
        best.getField("f").alias("best_facility_id"),
    )


def top_ed_hospitals_per_state(spark: SparkSession, root, k: int = 5) -> DataFrame:
    """The ``k`` best hospitals per state by ED index (a top-k report)."""
    hospitals = ed_hospital_index_unsorted(spark, root).where(F.col("state").isNotNull())
    order = [F.col("ed_performance_index").desc(), F.col("avg_ed_minutes").asc_nulls_last(), F.col("facility_id")]
    top = top_k_per_group(hospitals, ["state"], order, k)
    return top.select(
        "state", F.col("position").cast("int").alias("position"), "facility_id", "ed_performance_index", "avg_ed_minutes"
    )


# ---------------------------------------------------------------- all-condition latest reports


def _strict(timely: DataFrame) -> DataFrame:
    return timely.drop("end_date").withColumnRenamed("end_date_strict", "end_date")


def latest_measure_detail(spark: SparkSession, root) -> DataFrame:
    """Latest numeric observations for all conditions, with hospital attributes."""
    wh = warehouse(spark, root)
    strict = _strict(wh.timely)
    scored = latest_snapshot(strict, "end_date").where(F.col("score_num").isNotNull())
    key = ["facility_id", "condition", "measure_id", "score_num", "sample_num", "start_date", "end_date"]
    collapsed = collapse_duplicates(scored, key, label="measure_name")
    return collapsed.join(wh.dim, "facility_id").select(
        "facility_id",
        "state",
        "hospital_type_group",
        "ownership_group",
        "has_emergency_services",
        "condition",
        "measure_id",
        "measure_name",
        "score_num",
        "sample_num",
        "start_date",
        "end_date",
    )


def state_measure_stats(spark: SparkSession, root, min_n: int = 15) -> DataFrame:
    """Count, mean and spread of latest scores per state and measure, all conditions."""
    wh = warehouse(spark, root)
    scored = latest_snapshot(_strict(wh.timely), "end_date").where(F.col("score_num").isNotNull())
    collapsed = collapse_duplicates(scored, ["facility_id", "measure_id", "score_num", "end_date"], label="measure_name")
    joined = collapsed.join(wh.dim.select("facility_id", "state"), "facility_id")
    stats = group_stats(
        joined, ["state", "measure_id"], "score_num", min_n, label="measure_name",
        count_name="hospitals_reporting", mean_name="avg_score", stddev_name="stddev_score",
    )
    return stats.select(
        "state", "measure_id", "measure_name", "hospitals_reporting", "avg_score", "stddev_score"
    ).orderBy("measure_id", "avg_score", "state")


def within_state_percentile(spark: SparkSession, root) -> DataFrame:
    """Percent rank of each latest score within its state and measure (not inverted).

    Facilities missing from the dimension are dropped before ranking; a NULL
    state ranks as its own group.
    """
    wh = warehouse(spark, root)
    scored = latest_snapshot(_strict(wh.timely), "end_date").where(F.col("score_num").isNotNull())
    joined = scored.select("facility_id", "measure_id", "score_num").join(
        wh.dim.select("facility_id", "state"), "facility_id"
    )
    ranked = peer_percentile(joined, ["state", "measure_id"], "score_num", out="percentile_within_state")
    return ranked.select("facility_id", "state", "measure_id", "score_num", "percentile_within_state")


def ownership_measure_stats(
    spark: SparkSession, root, condition: str = ED_CONDITION, min_n: int = 15
) -> DataFrame:
    """Count, mean and spread of latest scores per ownership group and measure of one condition."""
    wh = warehouse(spark, root)
    rows = _strict(wh.timely).where(F.col("condition") == condition)
    scored = latest_snapshot(rows, "end_date").where(F.col("score_num").isNotNull())
    collapsed = collapse_duplicates(
        scored, ["facility_id", "condition", "measure_id", "score_num", "end_date"], label="measure_name"
    )
    joined = collapsed.join(wh.dim.select("facility_id", "ownership_group"), "facility_id")
    stats = group_stats(
        joined, ["ownership_group", "measure_id"], "score_num", min_n, label="measure_name",
        count_name="hospitals_reporting", mean_name="avg_score", stddev_name="stddev_score",
    )
    return stats.select(
        "ownership_group", "measure_id", "measure_name", "hospitals_reporting", "avg_score", "stddev_score"
    ).orderBy("measure_id", "avg_score", "ownership_group")


# ---------------------------------------------------------------- history and variants


def ed_index_history(spark: SparkSession, root) -> DataFrame:
    """The hospital ED index for every reporting period, not only the latest."""
    wh = warehouse(spark, root)
    rows = ed_rows(wh.timely).where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull())
    collapsed = collapse_duplicates(rows, ED_KEY, label="measure_name")
    ranked = peer_percentile(collapsed, ["measure_id", "end_date"], "score_num", out="perf_percentile", invert=True)
    rollup = composite_index(
        ranked, ["facility_id", "end_date"], "measure_id", "perf_percentile", "score_num",
        measures_name="ed_measures_included", index_name="ed_performance_index", value_name="avg_ed_minutes",
    )
    return rollup.join(wh.dim.select("facility_id", "state"), "facility_id").select(
        "facility_id", "end_date", "state", "ed_measures_included", "ed_performance_index", "avg_ed_minutes"
    )


def ed_state_consistency(spark: SparkSession, root) -> DataFrame:
    """How each state's ED index compares over all periods, not only the latest.

    A state's index is the mean of its hospitals' indexes in a period, its rank
    1 plus the number of states above it then. Hospitals without a state count
    in the national index alone. Windows hold one row per state and period.
    """
    index = F.col("ed_performance_index")
    by_state = ed_index_history(spark, root).groupBy("end_date", "state").agg(
        rnd(F.avg(index), 6).alias("idx"), F.sum(index).alias("total"), F.count(index).alias("hospitals")
    )
    period = Window.partitionBy("end_date")
    national = rnd(F.sum("total").over(period) / F.sum("hospitals").over(period), 6)
    states = by_state.withColumn("national", national).where(F.col("state").isNotNull())
    ranked = states.withColumn("rank", F.rank().over(period.orderBy(F.col("idx").desc())).cast("bigint"))
    return ranked.groupBy("state").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("idx") > F.col("national")).alias("periods_above_national"),
        rnd(F.avg("idx"), 4).alias("mean_index"),
        rnd(F.avg("rank"), 2).alias("mean_rank"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
    )


def ed_index_year_change(spark: SparkSession, root) -> DataFrame:
    """Change in each hospital's ED index from the period a year before the latest one."""
    history = ed_index_history(spark, root)
    latest_date = history.agg(F.max("end_date")).scalar()
    latest = history.where(F.col("end_date") == latest_date).select(
        "facility_id", "state", F.col("ed_performance_index").alias("index_latest")
    )
    prior = history.where(F.col("end_date") == F.add_months(latest_date, -12)).select(
        "facility_id", F.col("ed_performance_index").alias("index_prior")
    )
    return latest.join(prior, "facility_id").select(
        "facility_id", "state", "index_latest", "index_prior",
        rnd(F.col("index_latest") - F.col("index_prior"), 4).alias("change"),
    )


def direction_aware_ed_index(spark: SparkSession, root) -> DataFrame:
    """ED index whose percentiles follow each measure's direction of better performance.

    The catalog join is left to AQE, which broadcasts it when its measured size
    is under the threshold.
    """
    wh = warehouse(spark, root)
    directions = wh.catalog.where(F.col("lower_is_better").isNotNull()).select("measure_id", "lower_is_better")
    ed = ed_rows(wh.timely).join(directions, "measure_id")
    d_rows = latest_snapshot(ed, "end_date", scope=ed_rows(wh.timely)).where(F.col("score_num").isNotNull())
    collapsed = collapse_duplicates(d_rows, ED_KEY + ["lower_is_better"], label="measure_name")
    ranked = peer_percentile(collapsed, ["measure_id"], "score_num", out="pct")
    oriented = ranked.withColumn(
        "perf_percentile", F.when(F.col("lower_is_better"), F.lit(1.0) - F.col("pct")).otherwise(F.col("pct"))
    )
    per_hospital = oriented.groupBy("facility_id").agg(
        F.count_distinct("measure_id").alias("ed_measures_included"),
        rnd(F.avg("perf_percentile"), 4).alias("ed_performance_index"),
    )
    return per_hospital.join(wh.dim.select("facility_id", "state"), "facility_id").select(
        "facility_id", "state", "ed_measures_included", "ed_performance_index"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ED_CTES_SQL = f"""
ed_rows AS (SELECT * FROM fact_timely_care WHERE condition = '{ED_CONDITION}' AND measure_id <> '{VOLUME_MEASURE}'),
ed_base AS (
    SELECT facility_id, measure_id, max(measure_name) AS measure_name, score_num, sample_num, end_date
    FROM ed_rows GROUP BY facility_id, measure_id, score_num, sample_num, end_date
),
ed_ranked AS (
    SELECT *, 1.0 - {q.pct_rank('measure_id', 'score_num')} AS perf_percentile
    FROM ed_base
    WHERE score_num IS NOT NULL AND end_date = (SELECT max(end_date) FROM ed_base)
),
ed_hospital AS (
    SELECT facility_id, count(DISTINCT measure_id)::BIGINT AS ed_measures_included,
        {q.rnd('avg(perf_percentile)', 4)} AS ed_performance_index,
        {q.rnd('avg(score_num)', 2)} AS avg_ed_minutes
    FROM ed_ranked GROUP BY facility_id
),
ed_index AS (
    SELECT h.facility_id, d.facility_name, d.city_town, d.state, d.county_parish, d.hospital_type_group,
        d.ownership_group, h.ed_measures_included, h.ed_performance_index, h.avg_ed_minutes
    FROM ed_hospital h JOIN dim_hospital d USING (facility_id)
),
ed_measure AS (
    SELECT measure_id, max(measure_name) AS measure_name, count(*)::BIGINT AS hospitals_reporting_measure,
        {q.rnd('avg(score_num)', 2)} AS measure_avg_score, {q.rnd('stddev_samp(score_num)', 2)} AS measure_stddev_score
    FROM ed_ranked GROUP BY measure_id
),
ed_state AS (
    SELECT d.state, count(DISTINCT r.facility_id)::BIGINT AS state_hospitals,
        {q.rnd('avg(h.ed_performance_index)', 4)} AS avg_state_ed_performance_index
    FROM ed_ranked r JOIN dim_hospital d USING (facility_id) JOIN ed_hospital h USING (facility_id)
    GROUP BY d.state
),
ed_unified AS (
    SELECT d.facility_id, d.facility_name, d.city_town, d.state, d.county_parish, d.hospital_type_group,
        d.ownership_group, d.has_emergency_services, r.measure_id, m.measure_name, r.score_num, r.sample_num,
        r.end_date, r.perf_percentile, h.ed_measures_included, h.ed_performance_index, h.avg_ed_minutes,
        s.state_hospitals, s.avg_state_ed_performance_index, m.hospitals_reporting_measure,
        m.measure_avg_score, m.measure_stddev_score
    FROM ed_ranked r JOIN dim_hospital d ON d.facility_id = r.facility_id
    JOIN ed_hospital h ON h.facility_id = r.facility_id
    JOIN ed_state s ON s.state = d.state
    JOIN ed_measure m ON m.measure_id = r.measure_id
),
strict_fact AS (
    SELECT facility_id, condition, measure_id, measure_name, score_num, sample_num, start_date,
        end_date_strict AS end_date
    FROM fact_timely_care
)"""


def with_ed(select_sql: str) -> str:
    return with_warehouse(f"WITH {ED_CTES_SQL}\n{select_sql}")


ED_HOSPITAL_INDEX_SQL = with_ed("SELECT * FROM ed_index")
ED_PERFORMANCE_UNIFIED_SQL = with_ed("SELECT * FROM ed_unified")

ED_STATE_INDEX_SQL = with_ed(f"""
, s_rows AS (
    SELECT * FROM ed_rows WHERE score_num IS NOT NULL
    AND end_date = (SELECT max(end_date) FROM fact_timely_care WHERE condition = '{ED_CONDITION}')
), s_ranked AS (SELECT *, 1.0 - {q.pct_rank('measure_id', 'score_num')} AS p FROM s_rows),
s_h AS (SELECT facility_id, {q.rnd('avg(p)', 4)} AS idx FROM s_ranked GROUP BY facility_id)
SELECT d.state, count(*)::BIGINT AS hospitals, {q.rnd('avg(idx)', 4)} AS avg_state_ed_performance_index
FROM s_h JOIN dim_hospital d USING (facility_id) GROUP BY d.state""")

ED_STATE_EXTREMES_SQL = with_ed("""
, p AS (SELECT DISTINCT state, avg_state_ed_performance_index AS v FROM ed_unified WHERE state IS NOT NULL)
SELECT * FROM (SELECT 'top' AS extreme, state, v AS avg_state_ed_performance_index FROM p ORDER BY v DESC, state LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'bottom', state, v FROM p ORDER BY v, state LIMIT 1)""")

ED_INDEX_BY_TYPE_OWNERSHIP_SQL = with_ed(f"""
SELECT hospital_type_group, ownership_group, count(*)::BIGINT AS hospitals,
    {q.rnd('avg(ed_performance_index)', 4)} AS avg_ed_performance_index
FROM ed_index GROUP BY 1, 2""")

ED_MEASURE_VARIATION_SQL = with_ed("""
SELECT measure_id, max(measure_name) AS measure_name, max(hospitals_reporting_measure) AS hospitals_reporting_measure,
    max(measure_avg_score) AS measure_avg_score, max(measure_stddev_score) AS measure_stddev_score
FROM ed_unified GROUP BY measure_id""")

ED_NATIONAL_KPI_SQL = with_ed(f"""
SELECT count(*)::BIGINT AS hospitals, {q.rnd('avg(ed_performance_index)', 4)} AS avg_ed_performance_index,
    {q.rnd('avg(avg_ed_minutes)', 2)} AS avg_ed_minutes FROM ed_index""")

ED_INDEX_SPREAD_BY_STATE_SQL = with_ed(f"""
SELECT state, count(*)::BIGINT AS hospitals, {q.rnd('avg(ed_performance_index)', 4)} AS avg_ed_performance_index,
    {q.rnd('stddev_samp(ed_performance_index)', 4)} AS stddev_ed_performance_index,
    min(ed_performance_index) AS min_ed_performance_index, max(ed_performance_index) AS max_ed_performance_index
FROM ed_index GROUP BY state""")

ED_MINUTES_BY_TYPE_SQL = with_ed(f"""
, mr AS (
    SELECT * FROM ed_base
    WHERE score_num IS NOT NULL AND end_date = (SELECT max(end_date) FROM ed_base)
    AND measure_id IN (SELECT measure_id FROM measure_catalog WHERE unit = '{MINUTES_UNIT}')
), mh AS (
    SELECT d.hospital_type_group, mr.measure_id, mr.facility_id, max(mr.measure_name) AS measure_name,
        avg(mr.score_num) AS minutes
    FROM mr JOIN dim_hospital d USING (facility_id) GROUP BY 1, 2, 3
)
SELECT hospital_type_group, measure_id, max(measure_name) AS measure_name, count(*)::BIGINT AS hospitals_reporting,
    {q.rnd('avg(minutes)', 2)} AS avg_minutes, {q.rnd('stddev_samp(minutes)', 2)} AS stddev_minutes,
    {q.rnd('min(minutes)', 2)} AS min_minutes, {q.rnd('max(minutes)', 2)} AS max_minutes
FROM mh GROUP BY 1, 2""")

COUNTY_ED_INDEX_SQL = with_ed(f"""
SELECT state, county_parish, count(*)::BIGINT AS hospitals,
    {q.rnd('avg(ed_performance_index)', 4)} AS avg_ed_performance_index,
    arg_min(facility_id, (-ed_performance_index, facility_id)) AS best_facility_id
FROM ed_index GROUP BY 1, 2""")

TOP_ED_HOSPITALS_PER_STATE_SQL = with_ed("""
SELECT * FROM (
    SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY ed_performance_index DESC,
            avg_ed_minutes ASC NULLS LAST, facility_id) AS INTEGER) AS position,
        facility_id, ed_performance_index, avg_ed_minutes
    FROM ed_index WHERE state IS NOT NULL) WHERE position <= 5""")

LATEST_MEASURE_DETAIL_SQL = with_ed("""
, c AS (
    SELECT facility_id, condition, measure_id, max(measure_name) AS measure_name, score_num, sample_num,
        start_date, end_date
    FROM strict_fact GROUP BY facility_id, condition, measure_id, score_num, sample_num, start_date, end_date
)
SELECT c.facility_id, d.state, d.hospital_type_group, d.ownership_group, d.has_emergency_services, c.condition,
    c.measure_id, c.measure_name, c.score_num, c.sample_num, c.start_date, c.end_date
FROM c JOIN dim_hospital d USING (facility_id)
WHERE c.score_num IS NOT NULL AND c.end_date = (SELECT max(end_date) FROM strict_fact)""")

STATE_MEASURE_STATS_SQL = with_ed(f"""
, c AS (
    SELECT facility_id, measure_id, max(measure_name) AS measure_name, score_num, end_date
    FROM strict_fact GROUP BY facility_id, measure_id, score_num, end_date
)
SELECT d.state, c.measure_id, max(c.measure_name) AS measure_name, count(*)::BIGINT AS hospitals_reporting,
    {q.rnd('avg(c.score_num)', 2)} AS avg_score, {q.rnd('stddev_samp(c.score_num)', 2)} AS stddev_score
FROM c JOIN dim_hospital d USING (facility_id)
WHERE c.score_num IS NOT NULL AND c.end_date = (SELECT max(end_date) FROM strict_fact)
GROUP BY d.state, c.measure_id HAVING count(*) >= 15""")

WITHIN_STATE_PERCENTILE_SQL = with_ed(f"""
, r AS (
    SELECT s.facility_id, d.state, s.measure_id, s.score_num FROM strict_fact s JOIN dim_hospital d USING (facility_id)
    WHERE s.score_num IS NOT NULL AND s.end_date = (SELECT max(end_date) FROM strict_fact)
)
SELECT facility_id, state, measure_id, score_num, {q.pct_rank('state, measure_id', 'score_num')} AS percentile_within_state
FROM r""")

OWNERSHIP_MEASURE_STATS_SQL = with_ed(f"""
, cond AS (SELECT * FROM strict_fact WHERE condition = '{ED_CONDITION}'),
c AS (
    SELECT facility_id, condition, measure_id, max(measure_name) AS measure_name, score_num, end_date
    FROM cond GROUP BY facility_id, condition, measure_id, score_num, end_date
)
SELECT d.ownership_group, c.measure_id, max(c.measure_name) AS measure_name, count(*)::BIGINT AS hospitals_reporting,
    {q.rnd('avg(c.score_num)', 2)} AS avg_score, {q.rnd('stddev_samp(c.score_num)', 2)} AS stddev_score
FROM c JOIN dim_hospital d USING (facility_id)
WHERE c.score_num IS NOT NULL AND c.end_date = (SELECT max(end_date) FROM cond)
GROUP BY d.ownership_group, c.measure_id HAVING count(*) >= 15""")

ED_INDEX_HISTORY_SQL = with_ed(f"""
, hb AS (SELECT * FROM ed_base WHERE score_num IS NOT NULL AND end_date IS NOT NULL),
hr AS (SELECT *, 1.0 - {q.pct_rank('measure_id, end_date', 'score_num')} AS p FROM hb),
hh AS (SELECT facility_id, end_date, count(DISTINCT measure_id)::BIGINT AS ed_measures_included,
        {q.rnd('avg(p)', 4)} AS ed_performance_index, {q.rnd('avg(score_num)', 2)} AS avg_ed_minutes
    FROM hr GROUP BY 1, 2)
SELECT hh.facility_id, hh.end_date, d.state, hh.ed_measures_included, hh.ed_performance_index, hh.avg_ed_minutes
FROM hh JOIN dim_hospital d USING (facility_id)""")

ED_INDEX_YEAR_CHANGE_SQL = with_ed(f"""
, hb AS (SELECT * FROM ed_base WHERE score_num IS NOT NULL AND end_date IS NOT NULL),
hr AS (SELECT *, 1.0 - {q.pct_rank('measure_id, end_date', 'score_num')} AS p FROM hb),
hh AS (SELECT facility_id, end_date, {q.rnd('avg(p)', 4)} AS idx FROM hr GROUP BY 1, 2),
hd AS (SELECT hh.*, d.state FROM hh JOIN dim_hospital d USING (facility_id)),
l AS (SELECT max(end_date) AS d FROM hd)
SELECT a.facility_id, a.state, a.idx AS index_latest, b.idx AS index_prior, {q.rnd('a.idx - b.idx', 4)} AS change
FROM hd a JOIN hd b ON a.facility_id = b.facility_id
WHERE a.end_date = (SELECT d FROM l) AND b.end_date = CAST((SELECT d FROM l) - INTERVAL 1 YEAR AS DATE)""")

DIRECTION_AWARE_ED_INDEX_SQL = with_ed(f"""
, dr AS (
    SELECT b.*, c.lower_is_better FROM ed_base b JOIN measure_catalog c USING (measure_id)
    WHERE c.lower_is_better IS NOT NULL AND b.score_num IS NOT NULL
      AND b.end_date = (SELECT max(end_date) FROM ed_base)
),
rk AS (SELECT *, CASE WHEN lower_is_better THEN 1.0 - {q.pct_rank('measure_id', 'score_num')}
        ELSE {q.pct_rank('measure_id', 'score_num')} END AS p FROM dr),
h AS (SELECT facility_id, count(DISTINCT measure_id)::BIGINT AS ed_measures_included,
        {q.rnd('avg(p)', 4)} AS ed_performance_index FROM rk GROUP BY 1)
SELECT h.facility_id, d.state, h.ed_measures_included, h.ed_performance_index
FROM h JOIN dim_hospital d USING (facility_id)""")

ED_STATE_CONSISTENCY_SQL = f"""
WITH history AS ({ED_INDEX_HISTORY_SQL}),
national AS (SELECT end_date, round(avg(ed_performance_index), 6) AS national FROM history GROUP BY end_date),
states AS (
    SELECT end_date, state, round(avg(ed_performance_index), 6) AS idx
    FROM history WHERE state IS NOT NULL GROUP BY end_date, state
),
ranked AS (
    SELECT a.*, 1 + (SELECT count(*) FROM states b WHERE b.end_date = a.end_date AND b.idx > a.idx) AS place FROM states a
)
SELECT state, count(*)::BIGINT AS periods, count(*) FILTER (idx > national)::BIGINT AS periods_above_national,
    round(avg(idx), 4) AS mean_index, round(avg(place), 2) AS mean_rank,
    min(place)::BIGINT AS best_rank, max(place)::BIGINT AS worst_rank
FROM ranked JOIN national USING (end_date) GROUP BY state"""
