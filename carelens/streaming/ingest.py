"""Streaming ingest of the timely-care extract into the typed fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.plans.warehouse import type_care_rows, with_warehouse
from carelens.streaming.common import run_to_completion, stream_extract, stream_paths


def stream_care_ingest(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append typed care rows to the fact table, exactly once across restarts.

    The Parquet file sink records each batch's files in its metadata log
    before the batch counts as done, and readers of the table see only
    logged files, so a batch replayed after a failure never doubles rows.
    Returns the table as it stands after all present files are processed.
    """
    paths = stream_paths(spark, root, "stream_care_ingest", base)
    typed = type_care_rows(stream_extract(spark, root, "care_measures", max_files_per_trigger), keep=("released_at",))
    query = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(paths.table)
    )
    run_to_completion(query)
    return spark.read.schema(typed.schema).parquet(paths.table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_CARE_INGEST_SQL = with_warehouse("SELECT * FROM timely_released")
