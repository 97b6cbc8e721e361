"""Patient experience: survey means beside overall ratings, mismatches and aspect spread.

The per-facility survey summary is aggregated before it meets the dimension,
so the joins see one row per facility instead of one per survey row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rnd
from carelens.operators import latest_per_group, latest_snapshot, pearson
from carelens.operators.stats import pearson_expr
from carelens.plans import sqltext as q
from carelens.plans.warehouse import type_survey_rows, warehouse, with_warehouse

# The survey volume repeats on each star-rating row of a facility and period;
# the sum over all rows is divided by the number of star-rating measures.
STAR_MEASURES = 11

ASPECT_SUFFIX = " - star rating"

MISMATCH_HIGH_LOW = "High overall / Low patient"
MISMATCH_LOW_HIGH = "Low overall / High patient"
MISMATCH_GAP = "Large gap (>= 1.5 stars)"
MISMATCH_ALIGNED = "Aligned / moderate gap"


def patient_rating_summary(survey: DataFrame, n_measures: int = STAR_MEASURES) -> DataFrame:
    """Per facility: mean star rating (2 places), survey volume and rows used."""
    total = F.sum("number_of_completed_surveys")
    return survey.groupBy("facility_id").agg(
        rnd(F.avg(F.col("patient_survey_star_rating").cast("double")), 2).alias("avg_patient_rating"),
        (total / F.lit(n_measures)).cast("bigint").alias("total_completed_surveys"),
        F.count(F.lit(1)).alias("rows_included"),
    )


def patient_vs_overall_detail(spark: SparkSession, root) -> DataFrame:
    """Reporting view: survey summary of each rated hospital with its attributes."""
    wh = warehouse(spark, root)
    summary = patient_rating_summary(wh.survey)
    joined = summary.join(wh.dim, "facility_id").join(
        wh.overall.where("is_available").select("facility_id", "overall_rating"), "facility_id"
    )
    return joined.select(
        "facility_id",
        "facility_name",
        "state",
        "city_town",
        "county_parish",
        "hospital_type_group",
        "ownership_group",
        "has_emergency_services",
        F.col("overall_rating").alias("overall_hospital_rating"),
        "avg_patient_rating",
        "total_completed_surveys",
        "rows_included",
    )


def patient_vs_overall(spark: SparkSession, root) -> DataFrame:
    """Per rated hospital: mean patient stars and survey volume beside the overall rating."""
    return (
        patient_vs_overall_detail(spark, root)
        .select(
            "facility_id",
            "facility_name",
            "state",
            "hospital_type_group",
            "ownership_group",
            "overall_hospital_rating",
            "avg_patient_rating",
            "total_completed_surveys",
        )
        .orderBy(F.col("avg_patient_rating").desc_nulls_last(), F.col("facility_id"))
    )


def mismatch_flag(overall: str = "overall_hospital_rating", patient: str = "avg_patient_rating"):
    """First rule that holds; a NULL patient mean falls through to aligned."""
    o, p = F.col(overall), F.col(patient)
    return (
        F.when((o >= 4) & (p <= 2.5), F.lit(MISMATCH_HIGH_LOW))
        .when((o <= 2) & (p >= 3.5), F.lit(MISMATCH_LOW_HIGH))
        .when(F.abs(p - o) >= 1.5, F.lit(MISMATCH_GAP))
        .otherwise(F.lit(MISMATCH_ALIGNED))
    )


def patient_rating_mismatch_detail(spark: SparkSession, root) -> DataFrame:
    """Reporting view: every detail column plus ``mismatch_flag``."""
    return patient_vs_overall_detail(spark, root).withColumn("mismatch_flag", mismatch_flag())


def patient_rating_mismatch(spark: SparkSession, root) -> DataFrame:
    """Flag hospitals whose overall rating and patient rating disagree."""
    return patient_rating_mismatch_detail(spark, root).select(
        "facility_id",
        "overall_hospital_rating",
        "avg_patient_rating",
        "total_completed_surveys",
        "rows_included",
        "mismatch_flag",
    )


def rating_gap_outliers(spark: SparkSession, root) -> DataFrame:
    """Hospitals that are not aligned, widest gap first."""
    flagged = patient_rating_mismatch(spark, root).where(F.col("mismatch_flag") != MISMATCH_ALIGNED)
    gap = rnd(F.col("avg_patient_rating") - F.col("overall_hospital_rating"), 2)
    return (
        flagged.select(
            "facility_id", "overall_hospital_rating", "avg_patient_rating", "mismatch_flag", gap.alias("rating_gap")
        )
        .orderBy(F.abs("rating_gap").desc(), F.col("facility_id"))
    )


def mismatch_by_state(spark: SparkSession, root) -> DataFrame:
    """Per state, how many rated hospitals fall under each mismatch rule.

    Counts every hospital of the mismatch view once (a hospital with no rated
    survey row falls through to aligned, as in the view) and gives the share
    that is not aligned, so a state map can show where patients and the
    overall rating disagree most. The four labels are fixed, so one grouped
    aggregation with conditional sums replaces a pivot and nothing is
    collected; a NULL state is its own row.
    """
    flag = F.col("mismatch_flag")

    def flagged(label: str):
        return F.sum(F.when(flag == label, 1).otherwise(0)).cast("bigint")

    return (
        patient_rating_mismatch_detail(spark, root)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("hospitals"),
            flagged(MISMATCH_HIGH_LOW).alias("high_overall_low_patient"),
            flagged(MISMATCH_LOW_HIGH).alias("low_overall_high_patient"),
            flagged(MISMATCH_GAP).alias("large_gap"),
            flagged(MISMATCH_ALIGNED).alias("aligned"),
        )
        .withColumn(
            "mismatch_share", rnd((F.col("hospitals") - F.col("aligned")) / F.col("hospitals"), 4)
        )
        .orderBy(F.col("mismatch_share").desc(), F.col("state").asc())
    )


def rating_correlation(spark: SparkSession, root) -> DataFrame:
    """Pearson correlation of overall rating and mean patient rating."""
    return pearson(patient_vs_overall_detail(spark, root), "overall_hospital_rating", "avg_patient_rating")


def patient_rating_by_star(spark: SparkSession, root) -> DataFrame:
    """Level and spread of mean patient ratings for each overall star."""
    detail = patient_vs_overall_detail(spark, root).where(F.col("avg_patient_rating").isNotNull())
    return detail.groupBy("overall_hospital_rating").agg(
        F.count(F.lit(1)).alias("hospitals"),
        rnd(F.avg("avg_patient_rating"), 2).alias("mean_rating"),
        rnd(F.stddev_samp("avg_patient_rating"), 3).alias("stddev_rating"),
        F.min("avg_patient_rating").alias("min_rating"),
        F.max("avg_patient_rating").alias("max_rating"),
    )


def _rated_survey(spark, root) -> DataFrame:
    return warehouse(spark, root).survey.where(F.col("patient_survey_star_rating").isNotNull())


def aspect_variation(spark: SparkSession, root, min_n: int = 2) -> DataFrame:
    """Mean and spread of star ratings per aspect at each aspect's own latest rated period.

    Filtering to the latest period per measure happens before the aggregate,
    through a semi join against the per-measure maxima.
    """
    latest = latest_per_group(_rated_survey(spark, root), ["hcahps_measure_id"], "end_date")
    aspect = F.replace(F.col("hcahps_question"), F.lit(ASPECT_SUFFIX), F.lit(""))
    stats = (
        latest.groupBy("hcahps_measure_id", aspect.alias("aspect"), F.col("end_date").alias("end_dt"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            rnd(F.avg(F.col("patient_survey_star_rating").cast("double")), 2).alias("avg_rating"),
            rnd(F.stddev_samp("patient_survey_star_rating"), 3).alias("rating_stddev"),
        )
        .where(F.col("n_rows") >= min_n)
    )
    return stats.orderBy(F.col("rating_stddev").desc_nulls_last(), "hcahps_measure_id", "aspect")


def aspect_star_distribution(spark: SparkSession, root) -> DataFrame:
    """Rated rows at each star level per aspect, at each aspect's own latest rated period.

    The counterpart of ``rating_distribution`` for the survey: it shows
    whether an aspect's mean comes from many middling ratings or from a split
    between high and low ones. ``share`` is the star's part of the aspect's
    rows. The counts combine map-side before their shuffle, and the share's
    window runs over the aggregated table, at most five rows per aspect.
    """
    latest = latest_per_group(_rated_survey(spark, root), ["hcahps_measure_id"], "end_date")
    aspect = F.replace(F.col("hcahps_question"), F.lit(ASPECT_SUFFIX), F.lit(""))
    counts = latest.groupBy(
        "hcahps_measure_id",
        aspect.alias("aspect"),
        F.col("end_date").alias("end_dt"),
        F.col("patient_survey_star_rating").alias("star"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    per_aspect = Window.partitionBy("hcahps_measure_id", "aspect", "end_dt")
    return counts.withColumn("share", rnd(F.col("n_rows") / F.sum("n_rows").over(per_aspect), 4)).orderBy(
        "hcahps_measure_id", "aspect", "star"
    )


def aspect_trend(spark: SparkSession, root) -> DataFrame:
    """Mean star rating per aspect and period and its change from the previous period.

    The window runs over the aggregated (measure, period) table, a few rows
    per measure, not over survey rows.
    """
    per_period = _rated_survey(spark, root).groupBy("hcahps_measure_id", "end_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("patient_survey_star_rating").cast("double")).alias("avg_rating"),
    )
    w = Window.partitionBy("hcahps_measure_id").orderBy("end_date")
    return per_period.withColumn("change", F.col("avg_rating") - F.lag("avg_rating").over(w))


def _survey_measure_ids(spark: SparkSession, root) -> DataFrame:
    """Distinct non-NULL measure ids of the star-rating survey rows."""
    wh = warehouse(spark, root)
    if wh.root is None:
        source = wh.survey
    else:
        source = type_survey_rows(wh.raw("survey_results"))
    return source.select("hcahps_measure_id").where(F.col("hcahps_measure_id").isNotNull()).distinct()


def survey_aspect_correlations(spark: SparkSession, root) -> DataFrame:
    """Correlation of every pair of aspects across hospitals at the latest period.

    Ratings are pivoted to one row per facility with a column per measure, and
    a single aggregation computes every pair's count, covariance and
    deviations over the facilities rated on both, so no pair rows are ever
    materialized. The pivot columns are the survey's star-rating measure ids,
    a list bounded by the number of survey measures, read from the raw
    extract with the fact's own cleaning: that needs no de-duplication and no
    latest-date pass. Measures without a rating at the latest period of the
    fact form no pair; a pair that no facility is rated on has a NULL
    correlation.
    """
    latest = latest_snapshot(warehouse(spark, root).survey, "end_date").where(F.col("patient_survey_star_rating").isNotNull())
    measures = sorted(r[0] for r in _survey_measure_ids(spark, root).collect())
    schema = "measure_a string, measure_b string, n_facilities bigint, correlation double"
    if len(measures) < 2:
        return spark.createDataFrame([], schema)
    wide = (
        latest.groupBy("facility_id")
        .pivot("hcahps_measure_id", measures)
        .agg(F.avg(F.col("patient_survey_star_rating").cast("double")))
    )
    aggs, pairs = [F.count(F.col(f"`{m}`")).alias(f"rated_{m}") for m in measures], []
    for i, a in enumerate(measures):
        for b in measures[i + 1 :]:
            both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
            x, y = F.when(both, F.col(f"`{a}`")), F.when(both, F.col(f"`{b}`"))
            n = f"n{len(pairs)}"
            c = f"c{len(pairs)}"
            aggs += [F.count(x).alias(n), pearson_expr(x, y).alias(c)]
            pairs.append((a, b, n, c))
    stats = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                     F.col(n).alias("n_facilities"), F.col(c).alias("correlation"),
                     ((F.col(f"`rated_{a}`") > 0) & (F.col(f"`rated_{b}`") > 0)).alias("present"))
            for a, b, n, c in pairs
        ]
    )
    return stats.select(F.inline(rows)).where("present").drop("present")


def survey_response_by_state(spark: SparkSession, root) -> DataFrame:
    """Completed surveys and mean response rate per state at the latest survey period."""
    wh = warehouse(spark, root)
    latest = latest_snapshot(wh.survey, "end_date")
    per_facility = latest.groupBy("facility_id").agg(
        F.max("number_of_completed_surveys").alias("surveys"),
        F.max("survey_response_rate_percent").alias("rate"),
    )
    return per_facility.join(wh.dim.select("facility_id", "state"), "facility_id").groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("surveys").cast("bigint").alias("completed_surveys"),
        rnd(F.avg("rate"), 2).alias("avg_response_rate"),
    )


def survey_volume_consistency(spark: SparkSession, root) -> DataFrame:
    """Facility periods whose completed-survey count differs across their survey rows."""
    from carelens.functions import clean_text, parse_count, parse_iso_date

    wh = warehouse(spark, root)
    rows = wh.raw("survey_results").select(
        clean_text("facility_id").alias("facility_id"),
        parse_iso_date("end_date").alias("end_date"),
        parse_count("number_of_completed_surveys").alias("surveys"),
    ).where(F.col("end_date").isNotNull())
    per_period = rows.groupBy("facility_id", "end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("surveys").alias("distinct_counts"),
        F.sum(F.when(F.col("surveys").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_counts"),
    )
    missing = F.col("missing_counts")
    return per_period.where(
        (F.col("distinct_counts") > 1) | ((missing >= 1) & (missing <= F.col("rows") - 1))
    ).select("facility_id", "end_date", "rows", "distinct_counts", "missing_counts")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PATIENT_DETAIL_CTE_SQL = f"""
patient_summary AS (
    SELECT facility_id,
        {q.rnd('avg(CAST(patient_survey_star_rating AS DOUBLE))', 2)} AS avg_patient_rating,
        CAST(sum(number_of_completed_surveys) // {STAR_MEASURES} AS BIGINT) AS total_completed_surveys,
        count(*)::BIGINT AS rows_included
    FROM fact_patients_rating GROUP BY facility_id
),
patient_detail AS (
    SELECT s.facility_id, d.facility_name, d.state, d.city_town, d.county_parish, d.hospital_type_group,
        d.ownership_group, d.has_emergency_services, o.overall_rating AS overall_hospital_rating,
        s.avg_patient_rating, s.total_completed_surveys, s.rows_included
    FROM patient_summary s JOIN dim_hospital d USING (facility_id)
    JOIN fact_overall_rating o ON o.facility_id = s.facility_id AND o.is_available
),
patient_mismatch AS (
    SELECT *, CASE
        WHEN overall_hospital_rating >= 4 AND avg_patient_rating <= 2.5 THEN '{MISMATCH_HIGH_LOW}'
        WHEN overall_hospital_rating <= 2 AND avg_patient_rating >= 3.5 THEN '{MISMATCH_LOW_HIGH}'
        WHEN abs(avg_patient_rating - overall_hospital_rating) >= 1.5 THEN '{MISMATCH_GAP}'
        ELSE '{MISMATCH_ALIGNED}' END AS mismatch_flag
    FROM patient_detail
),
rated_survey AS (SELECT * FROM fact_patients_rating WHERE patient_survey_star_rating IS NOT NULL)"""

PATIENT_VS_OVERALL_DETAIL_SQL = with_warehouse(f"WITH {PATIENT_DETAIL_CTE_SQL} SELECT * FROM patient_detail")

PATIENT_VS_OVERALL_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL}
SELECT facility_id, facility_name, state, hospital_type_group, ownership_group, overall_hospital_rating,
    avg_patient_rating, total_completed_surveys FROM patient_detail""")

PATIENT_RATING_MISMATCH_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL}
SELECT facility_id, overall_hospital_rating, avg_patient_rating, total_completed_surveys, rows_included,
    mismatch_flag FROM patient_mismatch""")

RATING_GAP_OUTLIERS_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL}
SELECT facility_id, overall_hospital_rating, avg_patient_rating, mismatch_flag,
    {q.rnd('avg_patient_rating - overall_hospital_rating', 2)} AS rating_gap
FROM patient_mismatch WHERE mismatch_flag <> '{MISMATCH_ALIGNED}'""")

MISMATCH_BY_STATE_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL}
SELECT state, count(*)::BIGINT AS hospitals,
    sum(CASE WHEN mismatch_flag = '{MISMATCH_HIGH_LOW}' THEN 1 ELSE 0 END)::BIGINT AS high_overall_low_patient,
    sum(CASE WHEN mismatch_flag = '{MISMATCH_LOW_HIGH}' THEN 1 ELSE 0 END)::BIGINT AS low_overall_high_patient,
    sum(CASE WHEN mismatch_flag = '{MISMATCH_GAP}' THEN 1 ELSE 0 END)::BIGINT AS large_gap,
    sum(CASE WHEN mismatch_flag = '{MISMATCH_ALIGNED}' THEN 1 ELSE 0 END)::BIGINT AS aligned,
    {q.rnd("sum(CASE WHEN mismatch_flag <> '" + MISMATCH_ALIGNED + "' THEN 1 ELSE 0 END) / count(*)", 4)}
        AS mismatch_share
FROM patient_mismatch GROUP BY state""")

RATING_CORRELATION_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL}
SELECT count(*)::BIGINT AS n_pairs,
    {q.rnd(q.corr('CAST(overall_hospital_rating AS DOUBLE)', 'avg_patient_rating'), 4)} AS correlation
FROM patient_detail WHERE avg_patient_rating IS NOT NULL""")

PATIENT_RATING_BY_STAR_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL}
SELECT overall_hospital_rating, count(*)::BIGINT AS hospitals,
    {q.rnd('avg(avg_patient_rating)', 2)} AS mean_rating,
    {q.rnd('stddev_samp(avg_patient_rating)', 3)} AS stddev_rating,
    min(avg_patient_rating) AS min_rating, max(avg_patient_rating) AS max_rating
FROM patient_detail WHERE avg_patient_rating IS NOT NULL GROUP BY overall_hospital_rating""")

ASPECT_VARIATION_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL},
latest AS (SELECT hcahps_measure_id, max(end_date) AS end_date FROM rated_survey
    WHERE hcahps_measure_id IS NOT NULL GROUP BY hcahps_measure_id)
SELECT r.hcahps_measure_id, replace(r.hcahps_question, '{ASPECT_SUFFIX}', '') AS aspect, r.end_date AS end_dt,
    count(*)::BIGINT AS n_rows,
    {q.rnd('avg(CAST(r.patient_survey_star_rating AS DOUBLE))', 2)} AS avg_rating,
    {q.rnd('stddev_samp(r.patient_survey_star_rating)', 3)} AS rating_stddev
FROM rated_survey r JOIN latest l ON l.hcahps_measure_id = r.hcahps_measure_id AND l.end_date = r.end_date
GROUP BY 1, 2, 3 HAVING count(*) >= 2""")

ASPECT_STAR_DISTRIBUTION_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL},
latest AS (SELECT hcahps_measure_id, max(end_date) AS end_date FROM rated_survey
    WHERE hcahps_measure_id IS NOT NULL GROUP BY hcahps_measure_id),
c AS (
    SELECT r.hcahps_measure_id, replace(r.hcahps_question, '{ASPECT_SUFFIX}', '') AS aspect, r.end_date AS end_dt,
        r.patient_survey_star_rating AS star, count(*)::BIGINT AS n_rows
    FROM rated_survey r JOIN latest l ON l.hcahps_measure_id = r.hcahps_measure_id AND l.end_date = r.end_date
    GROUP BY 1, 2, 3, 4
)
SELECT *, {q.rnd('n_rows / sum(n_rows) OVER (PARTITION BY hcahps_measure_id, aspect, end_dt)', 4)} AS share
FROM c""")

ASPECT_TREND_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL},
p AS (SELECT hcahps_measure_id, end_date, count(*)::BIGINT AS n_rows,
        avg(CAST(patient_survey_star_rating AS DOUBLE)) AS avg_rating
    FROM rated_survey GROUP BY 1, 2)
SELECT *, avg_rating - lag(avg_rating) OVER (PARTITION BY hcahps_measure_id ORDER BY end_date) AS change FROM p""")

SURVEY_ASPECT_CORRELATIONS_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL},
l AS (SELECT * FROM rated_survey WHERE end_date = (SELECT max(end_date) FROM fact_patients_rating)),
f AS (SELECT facility_id, hcahps_measure_id, avg(CAST(patient_survey_star_rating AS DOUBLE)) AS r
    FROM l GROUP BY 1, 2),
m AS (SELECT DISTINCT hcahps_measure_id AS id FROM f),
c AS (SELECT a.hcahps_measure_id AS measure_a, b.hcahps_measure_id AS measure_b, count(*)::BIGINT AS n,
        {q.corr('a.r', 'b.r')} AS correlation
    FROM f a JOIN f b ON a.facility_id = b.facility_id AND a.hcahps_measure_id < b.hcahps_measure_id GROUP BY 1, 2)
SELECT a.id AS measure_a, b.id AS measure_b, coalesce(c.n, 0) AS n_facilities, c.correlation
FROM m a JOIN m b ON a.id < b.id LEFT JOIN c ON c.measure_a = a.id AND c.measure_b = b.id""")

SURVEY_RESPONSE_BY_STATE_SQL = with_warehouse(f"""WITH {PATIENT_DETAIL_CTE_SQL},
l AS (SELECT * FROM fact_patients_rating WHERE end_date = (SELECT max(end_date) FROM fact_patients_rating)),
f AS (SELECT facility_id, max(number_of_completed_surveys) AS surveys, max(survey_response_rate_percent) AS rate
    FROM l GROUP BY 1)
SELECT d.state, count(*)::BIGINT AS facilities, CAST(sum(f.surveys) AS BIGINT) AS completed_surveys,
    {q.rnd('avg(f.rate)', 2)} AS avg_response_rate
FROM f JOIN dim_hospital d USING (facility_id) GROUP BY d.state""")

SURVEY_VOLUME_CONSISTENCY_SQL = with_warehouse(f"""
WITH v AS (SELECT {q.clean('facility_id')} AS facility_id, {q.iso_date('end_date')} AS end_date,
        {q.count('number_of_completed_surveys')} AS surveys FROM survey_results),
g AS (SELECT facility_id, end_date, count(*)::BIGINT AS rows, count(DISTINCT surveys)::BIGINT AS distinct_counts,
        count(*) FILTER (WHERE surveys IS NULL)::BIGINT AS missing_counts
    FROM v WHERE end_date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE distinct_counts > 1 OR (missing_counts >= 1 AND missing_counts <= rows - 1)""")
