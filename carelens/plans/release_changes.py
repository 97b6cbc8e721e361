"""What changed between two releases of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.history import CHANGED_FACILITIES_SQL
from carelens.plans.publishing import TABLES, publish_changes, publish_warehouse, release_contents, release_root
from carelens.plans.warehouse import with_warehouse
from carelens.sources.versioned import committed_versions

KEYS = {
    "dim_hospital": ("facility_id",),
    "fact_overall_rating": ("facility_id",),
    "fact_patients_rating": ("facility_id", "hcahps_measure_id", "end_date"),
    "fact_timely_care": ("facility_id", "measure_id", "end_date"),
}
# Facilities are dealt into so many ranges, and only ranges that differ are compared row by row.
RANGES = 1 << 20
SCHEMA = "table_name string, key_text string, change string, changed_columns string"


def unequal_ranges(old: DataFrame, new: DataFrame, keys: tuple[str, ...], ranges: int = RANGES) -> DataFrame:
    """The rows of both tables, marked by ``_is_new``, from those ranges of the first key in which they differ.

    A digest of the rows is added up per range, which moves next to nothing.
    Rows of a facility share a range, so a facility that leaves or enters with
    all its rows makes one range differ and not one per row.
    """
    columns = sorted(set(old.columns) - set(keys))
    at = F.pmod(F.xxhash64(keys[0]), F.lit(ranges)).alias("_range")
    # Hashing skips nulls, so the digest also takes which columns are null.
    digest = F.xxhash64(*keys, *columns, *[F.col(c).isNull() for c in (*keys, *columns)]).cast("decimal(20,0)")
    sums = [rows.groupBy(at).agg(F.struct(F.count("*"), F.sum(digest)).alias(side)) for rows, side in ((old, "_old"), (new, "_new"))]
    unequal = sums[0].join(sums[1], "_range", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_range")

    # At most ``ranges`` numbers.
    sides = [rows.select("*", at, F.lit(is_new).alias("_is_new")).join(F.broadcast(unequal), "_range", "left_semi") for rows, is_new in ((old, False), (new, True))]
    return sides[0].unionByName(sides[1]).drop("_range")


def differing_rows(old: DataFrame, new: DataFrame, keys: tuple[str, ...], ranges: int = RANGES) -> DataFrame:
    """key_text, change and changed_columns for every key whose rows differ.

    Only rows of ranges that differ are compared key by key. A key may have
    several rows, as care results do; they are compared as a whole, whatever
    their order.
    """
    columns = sorted(set(old.columns) - set(keys))

    def values(value, is_new: bool):
        return F.sort_array(F.collect_list(F.when(F.col("_is_new") == is_new, F.struct(value))))

    whole = F.struct(*columns)
    compared = unequal_ranges(old, new, keys, ranges).groupBy(*keys).agg(
        F.count_if(~F.col("_is_new")).alias("_n_old"), F.count_if("_is_new").alias("_n_new"), (values(whole, False) != values(whole, True)).alias("_differs"),
        F.concat_ws(",", *[F.when(values(F.col(c), False) != values(F.col(c), True), c) for c in columns]).alias("_columns"),
    )
    change = F.when(F.col("_n_old") == 0, "added").when(F.col("_n_new") == 0, "removed").otherwise("changed")
    return compared.where("_differs").select(
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias("key_text"),
        change.alias("change"), F.when(change == "changed", F.col("_columns")).alias("changed_columns"),
    )


def compare_releases(spark: SparkSession, path: str, old: int, new: int) -> DataFrame:
    """Every key that differs between the releases ``old`` and ``new`` below ``path``, from what was published alone.

    Tables that both releases take from the same place aren't read.
    """
    base = path.rstrip("/")
    places = [release_contents(spark, base, version) for version in (old, new)]
    found = [spark.createDataFrame([], SCHEMA)]
    for name in TABLES:
        paths = [place[name][0] for place in places]
        if paths[0] != paths[1]:
            tables = [spark.read.parquet(f"{base}/{table}") for table in paths]
            found.append(differing_rows(*tables, KEYS[name]).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def compare_warehouse_releases(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Publish the warehouse and then its facility changes, and list what the second release changed."""
    publish_warehouse(spark, root, target)
    base = release_root(spark, root, target)
    return compare_releases(spark, base, committed_versions(spark, base)[-1], publish_changes(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _compared_sql(table: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    same = " AND ".join(f"o.{k} = n.{k}" for k in keys)
    key = ", ".join(f"coalesce(o.{k}, n.{k})" for k in keys)
    differs = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""SELECT '{table}' AS table_name, concat_ws('|', {key}) AS key_text,
    CASE WHEN o.facility_id IS NULL THEN 'added' WHEN n.facility_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN o.facility_id = n.facility_id THEN concat_ws(',', {differs}) END AS changed_columns
FROM old_{table} o FULL JOIN new_{table} n ON {same}
WHERE o.facility_id IS NULL OR n.facility_id IS NULL OR concat_ws(',', {differs}) <> ''"""


COMPARE_WAREHOUSE_RELEASES_SQL = with_warehouse(f"""
WITH facilities AS ({CHANGED_FACILITIES_SQL}),
old_dim_hospital AS (SELECT * FROM dim_hospital),
new_dim_hospital AS (SELECT * EXCLUDE (overall_rating) FROM facilities),
old_fact_overall_rating AS (SELECT * FROM fact_overall_rating),
new_fact_overall_rating AS (SELECT facility_id, overall_rating, overall_rating IS NOT NULL AS is_available FROM facilities),
old_fact_patients_rating AS (SELECT * FROM fact_patients_rating),
new_fact_patients_rating AS (
    SELECT DISTINCT * EXCLUDE (raw_end_date, released_at) FROM survey_typed
    WHERE end_date IS NOT NULL AND facility_id IN (SELECT facility_id FROM facilities)
)
{_compared_sql("dim_hospital", ("facility_id",), ("facility_name", "city_town", "state", "county_parish", "hospital_type_group", "ownership_group", "has_emergency_services"))}
UNION ALL {_compared_sql("fact_overall_rating", ("facility_id",), ("overall_rating", "is_available"))}
UNION ALL {_compared_sql("fact_patients_rating", ("facility_id", "hcahps_measure_id", "end_date"),
    ("hcahps_question", "patient_survey_star_rating", "number_of_completed_surveys", "survey_response_rate_percent", "start_date"))}""")
