"""Streaming upserts: the patient rating fact and the hospital dimension.

Both keep a keyed table whose rows are replaced by newer versions of the same
key. Each micro-batch merges into the table version committed before it and
commits a new version numbered by the batch; a batch replayed after a
failure merges into the same predecessor and rewrites the same version, so
restarts neither lose nor double changes. The merge keeps, per key, the row
with the greatest timestamp, so arrival order does not matter.

The survey fact grows with every period, so it is stored in parts by period and
facility, and a batch rewrites only the parts that it has rows for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.plans.history import (
    STATE_SCHEMA,
    changes_as_state,
    clean_changes,
    initial_state,
    merge_state,
    visible_dimension,
)
from carelens.plans.history import APPLY_FACILITY_UPDATES_SQL
from carelens.plans.warehouse import Warehouse, type_survey_rows, with_warehouse
from carelens.sources.parted import merge_parts, read_parts
from carelens.sources.versioned import commit_version, read_before, read_current
from carelens.streaming.common import run_to_completion, stream_extract, stream_paths

SURVEY_KEY = ("facility_id", "hcahps_measure_id", "end_date")
# Parts of one period; changing it needs a new table.
SURVEY_SLICES = 4
SURVEY_VALUES = ("patient_survey_star_rating", "number_of_completed_surveys")
SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("facility_id", T.StringType()),
        T.StructField("hcahps_measure_id", T.StringType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("patient_survey_star_rating", T.IntegerType()),
        T.StructField("number_of_completed_surveys", T.IntegerType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("hcahps_measure_id", T.StringType()),
        T.StructField("raw_end_date", T.StringType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)


def latest_per_key(df: DataFrame, keys, order: str, values) -> DataFrame:
    """Per key, the row with the greatest ``order`` (ties: the greatest row)."""
    winner = df.groupBy(*keys).agg(F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("w"))
    return winner.select(*keys, *[F.col(f"w.{c}").alias(c) for c in values], F.col(f"w.{order}").alias(order))


def survey_part() -> Column:
    """The part of the survey fact that holds a row: its period and a slice of the facilities."""
    slice_ = F.pmod(F.xxhash64("facility_id"), F.lit(SURVEY_SLICES))
    return F.concat_ws("_", F.date_format("end_date", "yyyy-MM-dd"), slice_.cast("string"))


def stream_survey_upsert(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the patient rating fact from a survey stream, newest release winning.

    Rows without a valid end date or of a facility missing from the dimension
    are written to the quarantine table, one folder per batch.
    """
    paths = stream_paths(spark, root, "survey_fact_by_period", base)
    stream = stream_extract(spark, root, "survey_results", max_files_per_trigger)
    typed = type_survey_rows(stream, keep=(F.col("end_date").alias("raw_end_date"), "released_at"))
    known_ids = Warehouse(spark, root).dim.select("facility_id")

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, SURVEY_KEY, "released_at", SURVEY_VALUES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("end_date").isNotNull())
        unknown = dated.join(known_ids, "facility_id", "left_anti")
        quarantined = (
            batch.where(F.col("end_date").isNull())
            .withColumn("reason", F.lit("null_key"))
            .unionByName(unknown.withColumn("reason", F.lit("unknown_facility")))
            .select(*QUARANTINE_SCHEMA.fieldNames())
        )
        quarantined.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
        good = dated.join(known_ids, "facility_id", "left_semi").select(*SURVEY_SCHEMA.fieldNames())
        merge_parts(good, survey_part(), paths.table, batch_id + 1, newest)

    query = (
        typed.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return read_parts(spark, paths.table, SURVEY_SCHEMA)


def stream_facility_updates_merge(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply a stream of facility changes to the dimension, newest change winning.

    The state starts as the freshly built dimension. It keeps each facility's
    applied change time and a closed marker, so a late, older change never
    overwrites a newer one and a closed facility stays closed until a newer
    change arrives.
    """
    paths = stream_paths(spark, root, "stream_facility_updates_merge", base)
    stream = stream_extract(spark, root, "facility_updates", max_files_per_trigger)
    wh = Warehouse(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous = read_before(spark, paths.table, version, STATE_SCHEMA)
        state = previous if previous is not None else initial_state(wh.dim)
        commit_version(merge_state(state, changes_as_state(clean_changes(batch))), paths.table, version)

    query = (
        stream.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    current = read_current(spark, paths.table, STATE_SCHEMA)
    state = current if current is not None else initial_state(wh.dim)
    return visible_dimension(state)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_SURVEY_UPSERT_SQL = with_warehouse("""
SELECT facility_id, hcahps_measure_id, end_date, patient_survey_star_rating, number_of_completed_surveys, released_at
FROM survey_typed
WHERE end_date IS NOT NULL AND facility_id IN (SELECT facility_id FROM dim_hospital)
QUALIFY row_number() OVER (PARTITION BY facility_id, hcahps_measure_id, end_date ORDER BY released_at DESC,
    patient_survey_star_rating DESC NULLS LAST, number_of_completed_surveys DESC NULLS LAST) = 1""")

# The streamed merge ends in the same dimension as the batch upsert.
STREAM_FACILITY_UPDATES_MERGE_SQL = APPLY_FACILITY_UPDATES_SQL
