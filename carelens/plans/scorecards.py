"""Hospital and state scorecards joining the three themes.

A hospital's scorecard row carries its overall rating, its mean patient
survey rating and its ED performance index. Each theme is aggregated to one
row per facility before the joins, so every join is one-to-one on
``facility_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import parse_iso_date, rnd, strip_line_breaks, trim_spaces
from carelens.operators import pearson
from carelens.plans import sqltext as q
from carelens.plans.timeliness import ED_CTES_SQL, hospital_rollup, rank_ed_rows, typed_ed_rows
from carelens.plans.warehouse import publish_root, warehouse, with_warehouse, write_table

OUTCOMES = ("overall_rating", "avg_patient_rating", "ed_performance_index")
ATTRIBUTES = {
    "state": ("state",),
    "hospital_type_group": ("hospital_type_group",),
    "ownership_group": ("ownership_group",),
    "type_and_ownership": ("hospital_type_group", "ownership_group"),
}
VOLUME_BANDS = ("low", "medium", "high", "very high")


def hospital_scorecard_frame(spark: SparkSession, root) -> DataFrame:
    wh = warehouse(spark, root)
    patient = wh.survey.groupBy("facility_id").agg(
        rnd(F.avg(F.col("patient_survey_star_rating").cast("double")), 2).alias("avg_patient_rating")
    )
    ed = hospital_rollup(rank_ed_rows(typed_ed_rows(wh))).select(
        "facility_id", "ed_performance_index", "ed_measures_included"
    )
    joined = (
        wh.dim.select("facility_id", "state", "hospital_type_group", "ownership_group")
        .join(wh.overall.select("facility_id", "overall_rating"), "facility_id", "left")
        .join(patient, "facility_id", "left")
        .join(ed, "facility_id", "left")
    )
    themes = sum(
        (F.col(c).isNotNull().cast("int") for c in ("overall_rating", "avg_patient_rating", "ed_performance_index")),
        F.lit(0),
    )
    return joined.select(
        "facility_id",
        "state",
        "hospital_type_group",
        "ownership_group",
        "overall_rating",
        "avg_patient_rating",
        "ed_performance_index",
        "ed_measures_included",
        themes.cast("int").alias("themes_available"),
    )


def hospital_scorecard(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """One row per dimension facility with the three themes, written as a table."""
    frame = hospital_scorecard_frame(spark, root)
    path = target or f"{publish_root(spark, root)}/hospital_scorecard"
    return write_table(frame, path)


def state_scorecard(spark: SparkSession, root) -> DataFrame:
    """Per state: hospitals, ratings, patient rating and ED index side by side."""
    card = hospital_scorecard_frame(spark, root)
    return card.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.count("overall_rating").alias("hospitals_with_rating"),
        rnd(F.avg(F.col("overall_rating").cast("double")), 2).alias("avg_rating"),
        rnd(F.avg("avg_patient_rating"), 2).alias("avg_patient_rating"),
        F.count("ed_performance_index").alias("hospitals_with_ed_index"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_ed_performance_index"),
    )


def overall_vs_ed_correlation(spark: SparkSession, root) -> DataFrame:
    """Pearson correlation of overall star rating and ED index over hospitals with both."""
    return pearson(hospital_scorecard_frame(spark, root), "overall_rating", "ed_performance_index")


def hospital_outcomes(spark: SparkSession, root) -> DataFrame:
    """Scorecard rows as one row per hospital and outcome that it has."""
    outcomes = F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).cast("double").alias("value")) for c in OUTCOMES])
    card = hospital_scorecard_frame(spark, root)
    return card.select("state", "hospital_type_group", "ownership_group", F.inline(outcomes)).where("value IS NOT NULL")


def explained_variation(spark: SparkSession, root) -> DataFrame:
    """The share of each outcome's variation that lies between groups of hospitals.

    Groups are states, hospital types, owners, or types and owners together.
    ``adjusted_share`` allows for the number of groups, since many small groups
    explain some variation by chance. Count, mean and variance per group give
    both shares, so hospitals are aggregated once.
    """
    keys = F.array(*[F.struct(F.lit(a).alias("attribute"), F.array(*columns).alias("key")) for a, columns in ATTRIBUTES.items()])
    groups = hospital_outcomes(spark, root).select("outcome", "value", F.inline(keys)).groupBy("outcome", "attribute", "key").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    all_groups = Window.partitionBy("outcome", "attribute")
    overall = F.sum(F.col("n") * F.col("mean")).over(all_groups) / F.sum("n").over(all_groups)
    sums = groups.withColumn("between", F.col("n") * F.pow(F.col("mean") - overall, 2)).groupBy("outcome", "attribute").agg(
        F.sum("n").alias("hospitals"), F.count("key").alias("groups"), F.sum("between").alias("between"),
        F.sum(F.col("n") * F.col("variance")).alias("within"), (F.min("low") < F.max("high")).alias("varies"),
    )
    share = F.when(F.col("varies"), F.col("between") / (F.col("between") + F.col("within")))
    adjusted = 1 - F.try_divide((1 - share) * (F.col("hospitals") - 1), (F.col("hospitals") - F.col("groups")).cast("double"))
    every = spark.createDataFrame([(o, a) for o in OUTCOMES for a in ATTRIBUTES], "outcome string, attribute string")
    return every.join(sums, ["outcome", "attribute"], "left").select(
        "outcome", "attribute",
        F.coalesce("hospitals", F.lit(0)).cast("bigint").alias("hospitals"), F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
        rnd(share, 4).alias("explained_share"), rnd(adjusted, 4).alias("adjusted_share"),
    )


def mix_adjusted_state_comparison(spark: SparkSession, root) -> DataFrame:
    """Each state's mean outcome beside what its mix of hospital types and owners would give.

    A hospital is expected to reach the national mean of its type and owner.
    The difference is what the mix leaves unexplained. The national means come
    from the per-state sums, so hospitals are aggregated once.
    """
    cells = hospital_outcomes(spark, root).groupBy("outcome", "state", "hospital_type_group", "ownership_group").agg(
        F.count("value").alias("n"), F.sum("value").alias("total")
    )
    alike = Window.partitionBy("outcome", "hospital_type_group", "ownership_group")
    expected = F.col("n") * F.sum("total").over(alike) / F.sum("n").over(alike)
    states = cells.withColumn("expected_total", expected).groupBy("outcome", "state").agg(
        F.sum("n").alias("hospitals"), (F.sum("total") / F.sum("n")).alias("actual"),
        (F.sum("expected_total") / F.sum("n")).alias("expected"),
    )
    return states.select(
        "outcome", "state", "hospitals", rnd(F.col("actual"), 4).alias("actual"), rnd(F.col("expected"), 4).alias("expected"),
        rnd(F.col("actual") - F.col("expected"), 4).alias("difference"),
    )


def ed_volume_band_profile(spark: SparkSession, root) -> DataFrame:
    """ED performance by volume band: hospitals per band and their mean ED index.

    A facility's band is read at its own latest period; disagreeing rows take
    the highest band.
    """
    wh = warehouse(spark, root)
    band = F.lower(trim_spaces("score"))
    rank = F.array_position(F.array(*[F.lit(b) for b in VOLUME_BANDS]), band)
    rows = (
        wh.raw("care_measures")
        .where(trim_spaces("measure_id") == "EDV")
        .select(
            trim_spaces("facility_id").alias("facility_id"),
            parse_iso_date(strip_line_breaks(F.col("end_date"))).alias("end_date"),
            rank.alias("band_rank"),
        )
        .where((F.col("band_rank") > 0) & F.col("end_date").isNotNull())
    )
    per_facility = rows.groupBy("facility_id").agg(
        F.max(F.struct("end_date", "band_rank")).getField("band_rank").alias("band_rank")
    )
    labels = F.element_at(F.array(*[F.lit(b) for b in VOLUME_BANDS]), F.col("band_rank").cast("int"))
    joined = per_facility.join(hospital_scorecard_frame(spark, wh).select("facility_id", "ed_performance_index"),
                               "facility_id")
    return joined.groupBy(labels.alias("band")).agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.count("ed_performance_index").alias("hospitals_with_ed_index"),
        rnd(F.avg("ed_performance_index"), 4).alias("avg_ed_performance_index"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORECARD_CTE_SQL = f"""
{ED_CTES_SQL},
pat AS (SELECT facility_id, {q.rnd('avg(CAST(patient_survey_star_rating AS DOUBLE))', 2)} AS avg_patient_rating
    FROM fact_patients_rating GROUP BY 1),
card AS (
    SELECT d.facility_id, d.state, d.hospital_type_group, d.ownership_group, o.overall_rating,
        p.avg_patient_rating, h.ed_performance_index, h.ed_measures_included,
        CAST((o.overall_rating IS NOT NULL)::INT + (p.avg_patient_rating IS NOT NULL)::INT
            + (h.ed_performance_index IS NOT NULL)::INT AS INTEGER) AS themes_available
    FROM dim_hospital d LEFT JOIN fact_overall_rating o USING (facility_id)
    LEFT JOIN pat p USING (facility_id) LEFT JOIN ed_hospital h USING (facility_id)
)"""

HOSPITAL_SCORECARD_SQL = with_warehouse(f"WITH {SCORECARD_CTE_SQL} SELECT * FROM card")

STATE_SCORECARD_SQL = with_warehouse(f"""WITH {SCORECARD_CTE_SQL}
SELECT state, count(*)::BIGINT AS hospitals, count(overall_rating)::BIGINT AS hospitals_with_rating,
    {q.rnd('avg(CAST(overall_rating AS DOUBLE))', 2)} AS avg_rating,
    {q.rnd('avg(avg_patient_rating)', 2)} AS avg_patient_rating,
    count(ed_performance_index)::BIGINT AS hospitals_with_ed_index,
    {q.rnd('avg(ed_performance_index)', 4)} AS avg_ed_performance_index
FROM card GROUP BY state""")

OVERALL_VS_ED_CORRELATION_SQL = with_warehouse(f"""WITH {SCORECARD_CTE_SQL}
SELECT count(*)::BIGINT AS n_pairs,
    {q.rnd(q.corr('CAST(overall_rating AS DOUBLE)', 'ed_performance_index'), 4)} AS correlation
FROM card WHERE overall_rating IS NOT NULL AND ed_performance_index IS NOT NULL""")

OUTCOME_CTE_SQL = SCORECARD_CTE_SQL + ",\nlong AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS outcome, CAST({c} AS DOUBLE) AS value, state, hospital_type_group AS t, ownership_group AS o FROM card WHERE {c} IS NOT NULL"
    for c in OUTCOMES) + ")"

EXPLAINED_VARIATION_SQL = with_warehouse(f"""WITH {OUTCOME_CTE_SQL},
keyed AS (
    SELECT outcome, value, 'state' AS attribute, coalesce(state, '-') AS k FROM long
    UNION ALL SELECT outcome, value, 'hospital_type_group', t FROM long
    UNION ALL SELECT outcome, value, 'ownership_group', o FROM long
    UNION ALL SELECT outcome, value, 'type_and_ownership', t || '|' || o FROM long
),
means AS (SELECT *, avg(value) OVER (PARTITION BY outcome, attribute, k) AS g, avg(value) OVER (PARTITION BY outcome, attribute) AS m FROM keyed),
shares AS (
    SELECT outcome, attribute, count(*)::BIGINT AS hospitals, count(DISTINCT k)::BIGINT AS groups,
        CASE WHEN min(value) < max(value) THEN sum((g - m) ** 2) / sum((value - m) ** 2) END AS share
    FROM means GROUP BY 1, 2
)
SELECT outcome, attribute, coalesce(hospitals, 0) AS hospitals, coalesce(groups, 0) AS groups,
    {q.rnd('share', 4)} AS explained_share,
    {q.rnd('CASE WHEN hospitals > groups THEN 1 - (1 - share) * (hospitals - 1) / (hospitals - groups) END', 4)} AS adjusted_share
FROM (SELECT unnest({list(OUTCOMES)}) AS outcome) CROSS JOIN (SELECT unnest({list(ATTRIBUTES)}) AS attribute)
LEFT JOIN shares USING (outcome, attribute)""")

MIX_ADJUSTED_STATE_COMPARISON_SQL = with_warehouse(f"""WITH {OUTCOME_CTE_SQL},
e AS (SELECT *, avg(value) OVER (PARTITION BY outcome, t, o) AS expected FROM long)
SELECT outcome, state, count(*)::BIGINT AS hospitals, {q.rnd('avg(value)', 4)} AS actual,
    {q.rnd('avg(expected)', 4)} AS expected, {q.rnd('avg(value) - avg(expected)', 4)} AS difference
FROM e GROUP BY outcome, state""")

ED_VOLUME_BAND_PROFILE_SQL = with_warehouse(f"""WITH {SCORECARD_CTE_SQL},
b AS (
    SELECT {q.trimmed('facility_id')} AS facility_id, {q.iso_date(q.no_breaks('end_date'))} AS end_date,
        CASE lower({q.trimmed('score')}) WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
            WHEN 'very high' THEN 4 END AS band_rank
    FROM care_measures WHERE {q.trimmed('measure_id')} = 'EDV'
), v AS (SELECT * FROM b WHERE band_rank IS NOT NULL AND end_date IS NOT NULL),
f AS (SELECT facility_id, max(band_rank) AS band_rank FROM v
    WHERE (facility_id, end_date) IN (SELECT (facility_id, max(end_date)) FROM v GROUP BY facility_id)
    GROUP BY facility_id)
SELECT CASE f.band_rank WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' ELSE 'very high' END AS band,
    count(*)::BIGINT AS hospitals, count(c.ed_performance_index)::BIGINT AS hospitals_with_ed_index,
    {q.rnd('avg(c.ed_performance_index)', 4)} AS avg_ed_performance_index
FROM f JOIN card c USING (facility_id) GROUP BY 1""")
