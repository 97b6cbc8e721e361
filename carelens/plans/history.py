"""Facility changes: upserts into the dimension and a versioned history.

Changes arrive as rows of ``facility_updates``: ``update`` and ``open``
replace a facility's attributes (adding it when new), ``close`` removes it.
The dimension state keeps, per facility, the attributes of the change with
the greatest ``updated_at`` and whether that change closed the facility. The
merge is a last-writer-wins register per facility, so it is idempotent
(replaying changes changes nothing) and order-free (a late row with an older
``updated_at`` never overwrites a newer one). Ties at the greatest
``updated_at`` resolve to the greatest row, deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions import clean_text, emergency_flag, hospital_type_group, ownership_group, parse_star
from carelens.plans import sqltext as q
from carelens.plans.warehouse import (
    DIMENSION_COLUMNS,
    FACILITY_CLEAN_SQL,
    Warehouse,
    clean_facility_rows,
    emergency_flag_sql,
    ownership_group_sql,
    type_group_sql,
    with_warehouse,
    publish_root,
    warehouse,
    write_table,
)
from carelens.sources import FACILITY_COLUMNS

CHANGE_KINDS = ("update", "close", "open")
CLOSE = "close"

STATE_COLUMNS = DIMENSION_COLUMNS + ("applied_at", "is_closed")
# The overall star rating that came with a facility's state.
RATING = "overall_rating"
STATE_SCHEMA = T.StructType(
    [T.StructField(c, T.BooleanType() if c == "has_emergency_services" else T.StringType()) for c in DIMENSION_COLUMNS]
    + [T.StructField("applied_at", T.TimestampType()), T.StructField("is_closed", T.BooleanType())]
)


def clean_changes(raw: DataFrame) -> DataFrame:
    """Clean change rows as the dimension is cleaned; exact repeats count once."""
    cleaned = clean_facility_rows(raw, extra=(clean_text("change_kind").alias("change_kind"), "updated_at"))
    return cleaned.where(
        F.col("facility_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("change_kind").isin(*CHANGE_KINDS)
    ).distinct()


def changes_as_state(changes: DataFrame) -> DataFrame:
    """Change rows in dimension-state form, with their rating; groups and flag derived as for the dimension."""
    return changes.select(
        *[F.col(c) for c in DIMENSION_COLUMNS if c in changes.columns],
        hospital_type_group(F.col("hospital_type")).alias("hospital_type_group"),
        ownership_group(F.col("hospital_ownership")).alias("ownership_group"),
        emergency_flag(F.col("emergency_services")).alias("has_emergency_services"),
        F.col("updated_at").alias("applied_at"),
        (F.col("change_kind") == CLOSE).alias("is_closed"),
        parse_star("hospital_overall_rating").alias(RATING),
    ).select(*STATE_COLUMNS, RATING)


def initial_state(dim: DataFrame) -> DataFrame:
    """The dimension as state: no change applied yet, nothing closed."""
    return dim.select(
        *DIMENSION_COLUMNS, F.lit(None).cast("timestamp").alias("applied_at"), F.lit(False).alias("is_closed")
    )


def merge_state(state: DataFrame, incoming: DataFrame, columns: tuple[str, ...] = STATE_COLUMNS) -> DataFrame:
    """Last writer wins per facility; a missing ``applied_at`` is the oldest.

    One aggregation keyed by facility: the greatest (applied_at, row) struct
    per facility, combined map-side before the shuffle.
    """
    both = state.select(*columns).unionByName(incoming.select(*columns))
    order_key = F.coalesce(F.col("applied_at"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    rest = [c for c in columns if c != "facility_id"]
    winner = both.groupBy("facility_id").agg(
        F.max(F.struct(order_key.alias("_order"), *[F.col(c) for c in rest])).alias("w")
    )
    return winner.select("facility_id", *[F.col(f"w.{c}").alias(c) for c in rest])


def visible_dimension(state: DataFrame) -> DataFrame:
    return state.where(~F.col("is_closed")).select(*DIMENSION_COLUMNS)


def changed_facilities(wh: Warehouse | SparkSession, root=None) -> DataFrame:
    """The dimension with all facility changes applied, and each facility's overall rating after them.

    Takes a warehouse, or a session and a folder of extracts.
    """
    wh = wh if root is None else warehouse(wh, root)
    # Both sides have a row for every facility, too many to broadcast.
    state = initial_state(wh.dim).join(wh.overall.select("facility_id", RATING).hint("merge"), "facility_id", "left")
    changes = changes_as_state(clean_changes(wh.raw("facility_updates")))
    return merge_state(state, changes, (*STATE_COLUMNS, RATING)).where("NOT is_closed").select(*DIMENSION_COLUMNS, RATING)


def facility_versions(wh: Warehouse) -> DataFrame:
    """Every version of each facility with its validity interval.

    The window is keyed by facility, a handful of versions each.
    """
    attributes = (
        "facility_name", "state", ownership_group(F.col("hospital_ownership")).alias("ownership_group"),
        parse_star("hospital_overall_rating").alias("overall_rating"),
    )
    base = wh.facility_agreed.select(
        "facility_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("is_closed"), *attributes
    )
    change_rows = clean_changes(wh.raw("facility_updates")).select(
        "facility_id", F.col("updated_at").alias("valid_from"), (F.col("change_kind") == CLOSE).alias("is_closed"), *attributes
    )
    one_per_time = change_rows.groupBy("facility_id", "valid_from").agg(
        F.max(F.struct("is_closed", "facility_name", "state", "ownership_group", "overall_rating")).alias("v")
    ).select("facility_id", "valid_from", "v.*")
    w = Window.partitionBy("facility_id").orderBy(F.col("valid_from").asc_nulls_first())
    return base.unionByName(one_per_time).select(
        "facility_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "is_closed",
        "facility_name", "state", "ownership_group", "overall_rating",
    )


def facility_history(spark: SparkSession, root, target: str | None = None) -> DataFrame:
    """Every version of each facility with its validity interval, written as a table."""
    return write_table(facility_versions(warehouse(spark, root)), target or f"{publish_root(spark, root)}/facility_history")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CHANGES_CTE_SQL = f"""
changes AS (
    SELECT DISTINCT {FACILITY_CLEAN_SQL}, {q.clean('change_kind')} AS change_kind, updated_at
    FROM facility_updates
    WHERE {q.clean('facility_id')} IS NOT NULL AND updated_at IS NOT NULL
      AND {q.clean('change_kind')} IN ('update', 'close', 'open')
),
change_state AS (
    SELECT facility_id, facility_name, city_town, state, county_parish,
        {type_group_sql('hospital_type')} AS hospital_type_group,
        {ownership_group_sql('hospital_ownership')} AS ownership_group,
        {emergency_flag_sql('emergency_services')} AS has_emergency_services,
        updated_at AS applied_at, change_kind = 'close' AS is_closed, {q.star('hospital_overall_rating')} AS overall_rating
    FROM changes
),
all_state AS (
    SELECT d.*, CAST(NULL AS TIMESTAMPTZ) AS applied_at, false AS is_closed, o.overall_rating
    FROM dim_hospital d LEFT JOIN fact_overall_rating o USING (facility_id)
    UNION ALL SELECT * FROM change_state
),
winner AS (
    SELECT * FROM all_state
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY applied_at DESC NULLS LAST,
        facility_name DESC NULLS LAST, city_town DESC NULLS LAST, state DESC NULLS LAST,
        county_parish DESC NULLS LAST, hospital_type_group DESC, ownership_group DESC,
        has_emergency_services DESC NULLS LAST, is_closed DESC, overall_rating DESC NULLS LAST) = 1
)"""

CHANGED_FACILITIES_SQL = with_warehouse(f"""WITH {_CHANGES_CTE_SQL}
SELECT facility_id, facility_name, city_town, state, county_parish, hospital_type_group, ownership_group,
    has_emergency_services, overall_rating
FROM winner WHERE NOT is_closed""")
APPLY_FACILITY_UPDATES_SQL = f"SELECT * EXCLUDE (overall_rating) FROM ({CHANGED_FACILITIES_SQL})"

FACILITY_HISTORY_SQL = with_warehouse(f"""WITH {_CHANGES_CTE_SQL},
versions AS (
    SELECT facility_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, false AS is_closed, facility_name, state,
        {ownership_group_sql('hospital_ownership')} AS ownership_group,
        {q.star('hospital_overall_rating')} AS overall_rating
    FROM facility_agreed
    UNION ALL
    SELECT * FROM (
        SELECT facility_id, updated_at AS valid_from, change_kind = 'close' AS is_closed, facility_name, state,
            {ownership_group_sql('hospital_ownership')} AS ownership_group,
            {q.star('hospital_overall_rating')} AS overall_rating
        FROM changes)
    QUALIFY row_number() OVER (PARTITION BY facility_id, valid_from ORDER BY is_closed DESC,
        facility_name DESC NULLS LAST, state DESC NULLS LAST, ownership_group DESC,
        overall_rating DESC NULLS LAST) = 1
)
SELECT facility_id, valid_from,
    lead(valid_from) OVER (PARTITION BY facility_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to,
    is_closed, facility_name, state, ownership_group, overall_rating
FROM versions""")
