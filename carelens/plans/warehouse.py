"""Warehouse build: staging, cleaning, typing, key checks, quarantine and publishing.

The star schema has one dimension and three facts:

* ``dim_hospital`` - one row per facility, cleaned, with type and ownership
  groups and an emergency-services flag;
* ``fact_overall_rating`` - each facility's overall star rating, typed;
* ``fact_patients_rating`` - the star-rating rows of the patient survey;
* ``fact_timely_care`` - every timely-and-effective-care row, typed, with
  duplicates and suppressed scores kept, and two readings of the end date.

``Warehouse`` builds all of them lazily from one folder of extracts. Nothing
runs until a job's result is consumed, and a facility whose rows disagree is
held back (quarantined) instead of guessed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import (
    clean_text,
    emergency_flag,
    hospital_type_group,
    ownership_group,
    parse_count,
    parse_decimal,
    parse_iso_date,
    parse_rate,
    parse_star,
    strip_line_breaks,
    trim_spaces,
)
from carelens.operators import consistent_rows
from carelens.plans import sqltext as q
from carelens.session import scratch_root, source_tag
from carelens.sources import EXTRACT_COLUMNS, FACILITY_COLUMNS, extract_path, read_extract, select_extract
from carelens.sources.versioned import path_exists

DIMENSION_COLUMNS = (
    "facility_id",
    "facility_name",
    "city_town",
    "state",
    "county_parish",
    "hospital_type_group",
    "ownership_group",
    "has_emergency_services",
)

TIMELY_COLUMNS = (
    "facility_id",
    "condition",
    "measure_id",
    "measure_name",
    "score_num",
    "sample_num",
    "start_date",
    "end_date",
    "end_date_strict",
)

SURVEY_FACT_COLUMNS = (
    "facility_id",
    "hcahps_measure_id",
    "hcahps_question",
    "patient_survey_star_rating",
    "number_of_completed_surveys",
    "survey_response_rate_percent",
    "start_date",
    "end_date",
)

STAR_QUESTION_SUFFIX = "star rating"

# Rows that one task sorts or groups at a time, a few hundred bytes of memory each.
ROWS_PER_TASK = 500_000


# ---------------------------------------------------------------- row typing


def clean_facility_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trim every facility text column (spaces only); blanks become NULL."""
    return raw.select(*[clean_text(c).alias(c) for c in FACILITY_COLUMNS], *extra)


def dimension_row(df: DataFrame) -> DataFrame:
    """Project cleaned facility rows to dimension columns."""
    return df.select(
        "facility_id",
        "facility_name",
        "city_town",
        "state",
        "county_parish",
        hospital_type_group(F.col("hospital_type")).alias("hospital_type_group"),
        ownership_group(F.col("hospital_ownership")).alias("ownership_group"),
        emergency_flag(F.col("emergency_services")).alias("has_emergency_services"),
    )


def overall_rating_row(df: DataFrame) -> DataFrame:
    rating = parse_star(F.col("hospital_overall_rating"))
    return df.select("facility_id", rating.alias("overall_rating"), rating.isNotNull().alias("is_available"))


def type_survey_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Star-rating survey rows, trimmed and strictly typed, one per raw row."""
    question = clean_text("hcahps_question")
    star_rows = raw.where(F.lower(question).endswith(STAR_QUESTION_SUFFIX))
    return star_rows.select(
        clean_text("facility_id").alias("facility_id"),
        clean_text("hcahps_measure_id").alias("hcahps_measure_id"),
        clean_text("hcahps_question").alias("hcahps_question"),
        parse_star("patient_survey_star_rating").alias("patient_survey_star_rating"),
        parse_count("number_of_completed_surveys").alias("number_of_completed_surveys"),
        parse_rate("survey_response_rate_percent").alias("survey_response_rate_percent"),
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        *keep,
    )


def type_care_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Timely-care rows, one typed row per raw row (repeats stay).

    ``end_date`` is read after deleting CR and LF; ``end_date_strict`` is read
    as it stands, so a line break makes it NULL.
    """
    return raw.select(
        trim_spaces("facility_id").alias("facility_id"),
        trim_spaces("condition").alias("condition"),
        trim_spaces("measure_id").alias("measure_id"),
        trim_spaces("measure_name").alias("measure_name"),
        parse_decimal("score").alias("score_num"),
        parse_decimal("sample").alias("sample_num"),
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date(strip_line_breaks(F.col("end_date"))).alias("end_date"),
        parse_iso_date("end_date").alias("end_date_strict"),
        *keep,
    )


# ---------------------------------------------------------------- warehouse


class Warehouse:
    """Lazily built staged and modelled tables of one folder of extracts.

    Attributes are DataFrames; building one runs nothing. Callers may replace
    any modelled table (for example with a published copy) before use, and may
    give raw extracts as frames (for example staged CSV files) in ``extracts``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, extracts: dict[str, DataFrame] | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.root = root
        self.extracts = extracts or {}
        self.replaced = tables
        self._row_counts: dict[str, int] = {}
        # Where the releases lie that this one was opened from.
        self.releases: str | None = None
        for name, df in tables.items():
            setattr(self, name, df)

    def has(self, name: str) -> bool:
        """Whether the raw extract ``name`` is at hand."""
        return name in self.extracts or (self.root is not None and path_exists(self.spark, extract_path(self.root, name)))

    def raw(self, name: str) -> DataFrame:
        if name in self.extracts:
            return select_extract(self.extracts[name], EXTRACT_COLUMNS[name])
        if self.root is None:
            raise ValueError(f"no extract folder to read {name!r} from")
        return read_extract(self.spark, self.root, name)

    def by_facility(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows``, typed from the raw extract ``name``, dealt by facility into parts that a task can hold.

        Spark sizes the parts of a shuffle by their compressed bytes, and
        extracts repeat themselves so much that a small part can hold millions
        of rows. The number of rows comes from the footers of the files; where
        every core gets few of them, Spark is left to choose. Extracts given as
        frames aren't counted, as that would run them.
        """
        if name in self.extracts or self.root is None:
            return rows
        if name not in self._row_counts:
            self._row_counts[name] = self.raw(name).count()
        parts = -(-self._row_counts[name] // ROWS_PER_TASK)
        if parts <= self.spark.sparkContext.defaultParallelism:
            return rows
        # With fewer parts than a shuffle has by default, a later join would deal them again.
        return rows.repartition(max(parts, int(self.spark.conf.get("spark.sql.shuffle.partitions"))), "facility_id")

    # facility extract -------------------------------------------------
    @cached_property
    def facility_clean(self) -> DataFrame:
        return clean_facility_rows(self.raw("facility_info")).where(F.col("facility_id").isNotNull())

    @cached_property
    def _facility_split(self) -> tuple[DataFrame, DataFrame]:
        return consistent_rows(self.facility_clean, "facility_id", FACILITY_COLUMNS)

    @property
    def facility_agreed(self) -> DataFrame:
        """One cleaned row per facility whose rows all agree."""
        return self._facility_split[0]

    @property
    def facility_conflicts(self) -> DataFrame:
        """Facility ids with two or more different cleaned rows."""
        return self._facility_split[1]

    @cached_property
    def dim(self) -> DataFrame:
        return dimension_row(self.facility_agreed)

    @cached_property
    def overall(self) -> DataFrame:
        return overall_rating_row(self.facility_agreed)

    @cached_property
    def rated(self) -> DataFrame:
        """Dimension rows of facilities with an available overall rating."""
        return self.dim.join(self.overall.where("is_available"), "facility_id").drop("is_available")

    # survey extract ---------------------------------------------------
    @cached_property
    def survey_typed(self) -> DataFrame:
        """Typed star-rating rows before duplicates collapse and before quarantine."""
        return type_survey_rows(self.raw("survey_results"))

    @cached_property
    def survey(self) -> DataFrame:
        """The patient rating fact: distinct typed rows with a date and a known facility."""
        kept = self.by_facility(self.survey_typed.where(F.col("end_date").isNotNull()), "survey_results")
        # A semi join would be moved below the dealing; repeats go away either way.
        return kept.join(self.dim.select("facility_id"), "facility_id").distinct()

    # timely-care extract ---------------------------------------------
    @cached_property
    def timely(self) -> DataFrame:
        return type_care_rows(self.raw("care_measures"))

    @cached_property
    def timely_released(self) -> DataFrame:
        return type_care_rows(self.raw("care_measures"), keep=("released_at",))

    @cached_property
    def catalog(self) -> DataFrame:
        return self.raw("measure_catalog")


def warehouse(spark: SparkSession, root) -> Warehouse:
    return root if isinstance(root, Warehouse) else Warehouse(spark, root)


# ---------------------------------------------------------------- publishing locations


def publish_root(spark: SparkSession, root) -> str:
    """Where jobs write published tables when the caller names no target.

    ``carelens.warehouse.dir`` if set, else a folder under the shared
    ``spark.checkpoint.dir``, kept apart per source folder. A ``Warehouse``
    made of frames has no source folder, so its callers have to name a target.
    """
    source = root.root if isinstance(root, Warehouse) else root
    if not source:
        raise ValueError("these tables come from no folder; name a target to write to")
    base = spark.conf.get("carelens.warehouse.dir", None) or f"{scratch_root(spark)}/warehouse"
    return f"{base.rstrip('/')}/{source_tag(source)}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite a Parquet table and return it read back with the same schema.

    Rows of a partitioned table are first brought together by partition, so
    each has a few files of even size; large ones are split.
    """
    if partition_by:
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# ---------------------------------------------------------------- build jobs


def _target(spark, root, target, name):
    return target or f"{publish_root(spark, root)}/{name}"


def build_hospital_dimension(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Clean the facility extract into ``dim_hospital`` and write it.

    Exact repeats count once; a facility id with two or more different cleaned
    rows is quarantined (see ``quarantined_rows``) and absent here.
    """
    wh = warehouse(spark, root)
    return write_table(wh.dim, _target(spark, root, target, "dim_hospital"))


def category_groups(spark: SparkSession, root) -> DataFrame:
    """The type and ownership group of each facility, beside the cleaned labels they come from.

    Groups follow ordered, case-insensitive substring rules (first match
    wins, else ``Other``). Listing each facility's labels next to its groups
    lets a reader audit the rules; the dimension keeps only the groups. One
    row per facility of the dimension, a plain projection with no shuffle
    beyond the facility de-duplication the dimension already needs.
    """
    wh = warehouse(spark, root)
    return wh.facility_agreed.select(
        "facility_id",
        "hospital_type",
        "hospital_ownership",
        hospital_type_group(F.col("hospital_type")).alias("hospital_type_group"),
        ownership_group(F.col("hospital_ownership")).alias("ownership_group"),
    )


def build_overall_rating_fact(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Type each facility's overall star rating (1-5 or NULL) and write it."""
    wh = warehouse(spark, root)
    return write_table(wh.overall, _target(spark, root, target, "fact_overall_rating"))


def build_patient_rating_fact(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Keep, type and de-duplicate the star-rating survey rows and write them.

    Rows with no valid end date or an unknown facility go to quarantine.
    """
    wh = warehouse(spark, root)
    return write_table(wh.survey, _target(spark, root, target, "fact_patients_rating"))


def build_timely_care_fact(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Type every timely-care row and write the fact partitioned by period.

    Partitioning by ``end_date`` lets latest-period reports prune to one
    folder instead of scanning the whole fact.
    """
    wh = warehouse(spark, root)
    return write_table(wh.timely, _target(spark, root, target, "fact_timely_care"), partition_by=("end_date",))


# ---------------------------------------------------------------- key checks


def key_report(df: DataFrame, check: str, keys: tuple[str, ...]) -> DataFrame:
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return grouped.where(has_null | (F.col("rows") > 1)).select(
        F.lit(check).alias("check_name"),
        F.concat_ws("|", *parts).alias("key_text"),
        has_null.alias("has_null"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def primary_key_violations(spark: SparkSession, root) -> DataFrame:
    """NULL or repeated primary keys in the raw facility rows and the typed survey rows.

    Both checks run before duplicates collapse and before quarantine, so an
    exact repeat shows up as a repeated key.
    """
    wh = warehouse(spark, root)
    facility = key_report(
        wh.raw("facility_info").select(clean_text("facility_id").alias("facility_id")),
        "facility",
        ("facility_id",),
    )
    survey = key_report(wh.survey_typed, "patient_rating", ("facility_id", "hcahps_measure_id", "end_date"))
    return facility.unionByName(survey)


def missing_ids(fact: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    """Row counts of the facilities in ``fact`` that ``dim`` lacks.

    Rows are counted first, so that one per facility meets the dimension. An
    anti join would be moved below the count.
    """
    counts = fact.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(F.count(F.lit(1)).alias("rows"))
    missing = counts.join(dim.select("facility_id", F.lit(True).alias("_known")), "facility_id", "left").where("_known IS NULL")
    return missing.select(F.lit(name).alias("fact_name"), "facility_id", "rows")


def foreign_key_violations(spark: SparkSession, root) -> DataFrame:
    """Fact facility ids absent from the dimension, with their row counts."""
    wh = warehouse(spark, root)
    return missing_ids(wh.timely, wh.dim, "timely_care").unionByName(
        missing_ids(wh.survey_typed, wh.dim, "patient_rating")
    )


def quarantined_rows(spark: SparkSession, root) -> DataFrame:
    """Raw rows held back from the warehouse, with the reason.

    ``conflicting_facility``: facility rows of an id whose cleaned rows differ.
    ``null_key``: star-rating survey rows without a valid end date.
    ``unknown_facility``: other star-rating survey rows of an id not in the
    dimension. Repeated raw rows appear as often as they occur.
    """
    wh = warehouse(spark, root)
    facility = wh.facility_clean.join(wh.facility_conflicts, "facility_id", "left_semi").select(
        F.lit("facility_info").alias("source"),
        F.lit("conflicting_facility").alias("reason"),
        "facility_id",
        F.lit(None).cast("string").alias("raw_end_date"),
    )
    typed = type_survey_rows(wh.raw("survey_results"), keep=(F.col("end_date").alias("raw_end_date"),))
    null_key = typed.where(F.col("end_date").isNull()).select(
        F.lit("survey_results").alias("source"), F.lit("null_key").alias("reason"), "facility_id", "raw_end_date"
    )
    dated = typed.where(F.col("end_date").isNotNull())
    unknown = dated.join(wh.dim.select("facility_id"), "facility_id", "left_anti").select(
        F.lit("survey_results").alias("source"), F.lit("unknown_facility").alias("reason"), "facility_id", "raw_end_date"
    )
    return facility.unionByName(null_key).unionByName(unknown)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def type_group_sql(c: str) -> str:
    return (
        f"CASE WHEN contains(lower({c}), 'critical access') THEN 'Critical Access' "
        f"WHEN contains(lower({c}), 'acute care') THEN 'Acute Care' ELSE 'Other' END"
    )


def ownership_group_sql(c: str) -> str:
    def has(needle: str) -> str:
        return f"contains(lower({c}), '{needle}')"

    return (
        f"CASE WHEN {has('veterans')} OR {has('federal')} THEN 'Veterans/Federal' "
        f"WHEN {has('government')} THEN 'Government' "
        f"WHEN {has('non-profit')} OR {has('nonprofit')} THEN 'Nonprofit' "
        f"WHEN {has('physician')} THEN 'Physician-Owned' "
        f"WHEN {has('for-profit')} OR {has('proprietary')} THEN 'For-Profit' ELSE 'Other' END"
    )


def emergency_flag_sql(c: str) -> str:
    return f"CASE WHEN {c} = 'Yes' THEN true WHEN {c} = 'No' THEN false END"


def dimension_select_sql(source: str) -> str:
    """Dimension columns from cleaned facility rows."""
    return (
        "SELECT facility_id, facility_name, city_town, state, county_parish, "
        f"{type_group_sql('hospital_type')} AS hospital_type_group, "
        f"{ownership_group_sql('hospital_ownership')} AS ownership_group, "
        f"{emergency_flag_sql('emergency_services')} AS has_emergency_services FROM {source}"
    )


FACILITY_CLEAN_SQL = ", ".join(f"{q.clean(c)} AS {c}" for c in FACILITY_COLUMNS)

WAREHOUSE_CTES_SQL = f"""
facility_clean AS (
    SELECT {FACILITY_CLEAN_SQL} FROM facility_info WHERE {q.clean('facility_id')} IS NOT NULL
),
facility_distinct AS (SELECT DISTINCT * FROM facility_clean),
facility_conflict AS (
    SELECT facility_id FROM facility_distinct GROUP BY facility_id HAVING count(*) > 1
),
facility_agreed AS (
    SELECT * FROM facility_distinct WHERE facility_id NOT IN (SELECT facility_id FROM facility_conflict)
),
dim_hospital AS ({dimension_select_sql('facility_agreed')}),
fact_overall_rating AS (
    SELECT facility_id, {q.star('hospital_overall_rating')} AS overall_rating,
        {q.star('hospital_overall_rating')} IS NOT NULL AS is_available
    FROM facility_agreed
),
rated AS (
    SELECT d.*, o.overall_rating FROM dim_hospital d JOIN fact_overall_rating o USING (facility_id)
    WHERE o.is_available
),
survey_typed AS (
    SELECT {q.clean('facility_id')} AS facility_id,
        {q.clean('hcahps_measure_id')} AS hcahps_measure_id,
        {q.clean('hcahps_question')} AS hcahps_question,
        {q.star('patient_survey_star_rating')} AS patient_survey_star_rating,
        {q.count('number_of_completed_surveys')} AS number_of_completed_surveys,
        {q.rate('survey_response_rate_percent')} AS survey_response_rate_percent,
        {q.iso_date('start_date')} AS start_date,
        {q.iso_date('end_date')} AS end_date,
        end_date AS raw_end_date,
        released_at
    FROM survey_results
    WHERE ends_with(lower({q.clean('hcahps_question')}), 'star rating')
),
fact_patients_rating AS (
    SELECT DISTINCT facility_id, hcahps_measure_id, hcahps_question, patient_survey_star_rating,
        number_of_completed_surveys, survey_response_rate_percent, start_date, end_date
    FROM survey_typed
    WHERE end_date IS NOT NULL AND facility_id IN (SELECT facility_id FROM dim_hospital)
),
timely_released AS (
    SELECT {q.trimmed('facility_id')} AS facility_id,
        {q.trimmed('condition')} AS condition,
        {q.trimmed('measure_id')} AS measure_id,
        {q.trimmed('measure_name')} AS measure_name,
        {q.decimal('score')} AS score_num,
        {q.decimal('sample')} AS sample_num,
        {q.iso_date('start_date')} AS start_date,
        {q.iso_date(q.no_breaks('end_date'))} AS end_date,
        {q.iso_date('end_date')} AS end_date_strict,
        released_at
    FROM care_measures
),
fact_timely_care AS (
    SELECT facility_id, condition, measure_id, measure_name, score_num, sample_num,
        start_date, end_date, end_date_strict
    FROM timely_released
)
"""


def with_warehouse(select_sql: str) -> str:
    """Prefix a reference query with the warehouse CTEs."""
    body = select_sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {WAREHOUSE_CTES_SQL},\n{body[5:]}"
    return f"WITH {WAREHOUSE_CTES_SQL}\n{body}"


BUILD_HOSPITAL_DIMENSION_SQL = with_warehouse("SELECT * FROM dim_hospital")
BUILD_OVERALL_RATING_FACT_SQL = with_warehouse("SELECT * FROM fact_overall_rating")
BUILD_PATIENT_RATING_FACT_SQL = with_warehouse("SELECT * FROM fact_patients_rating")
BUILD_TIMELY_CARE_FACT_SQL = with_warehouse("SELECT * FROM fact_timely_care")

CATEGORY_GROUPS_SQL = with_warehouse(f"""
SELECT facility_id, hospital_type, hospital_ownership,
    {type_group_sql('hospital_type')} AS hospital_type_group,
    {ownership_group_sql('hospital_ownership')} AS ownership_group
FROM facility_agreed""")

PRIMARY_KEY_VIOLATIONS_SQL = with_warehouse(f"""
SELECT 'facility' AS check_name, coalesce(facility_id, '') AS key_text,
    facility_id IS NULL AS has_null, count(*)::BIGINT AS rows
FROM (SELECT {q.clean('facility_id')} AS facility_id FROM facility_info)
GROUP BY facility_id HAVING facility_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'patient_rating', concat_ws('|', coalesce(facility_id, ''), coalesce(hcahps_measure_id, ''),
        coalesce(CAST(end_date AS VARCHAR), '')),
    facility_id IS NULL OR hcahps_measure_id IS NULL OR end_date IS NULL, count(*)::BIGINT
FROM survey_typed
GROUP BY facility_id, hcahps_measure_id, end_date
HAVING facility_id IS NULL OR hcahps_measure_id IS NULL OR end_date IS NULL OR count(*) > 1
""")

FOREIGN_KEY_VIOLATIONS_SQL = with_warehouse("""
SELECT 'timely_care' AS fact_name, facility_id, count(*)::BIGINT AS rows
FROM fact_timely_care
WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM dim_hospital)
GROUP BY facility_id
UNION ALL
SELECT 'patient_rating', facility_id, count(*)::BIGINT
FROM survey_typed
WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM dim_hospital)
GROUP BY facility_id
""")

QUARANTINED_ROWS_SQL = with_warehouse("""
SELECT 'facility_info' AS source, 'conflicting_facility' AS reason, facility_id, CAST(NULL AS VARCHAR) AS raw_end_date
FROM facility_clean WHERE facility_id IN (SELECT facility_id FROM facility_conflict)
UNION ALL
SELECT 'survey_results', 'null_key', facility_id, raw_end_date FROM survey_typed WHERE end_date IS NULL
UNION ALL
SELECT 'survey_results', 'unknown_facility', facility_id, raw_end_date FROM survey_typed
WHERE end_date IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM dim_hospital)
""")
