"""Streaming arrival counts per measure and release day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions import parse_decimal, trim_spaces, utc_day
from carelens.plans import sqltext as q
from carelens.sources.versioned import commit_version, read_current
from carelens.streaming.common import run_to_completion, stream_extract, stream_paths

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("measure_id", T.StringType()),
        T.StructField("release_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("numeric_rows", T.LongType()),
    ]
)


def stream_release_counts(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows and numeric rows per measure and UTC release day, late rows included.

    No watermark: a row published long ago but arriving now still counts, so
    the state keeps one small counter per (measure, day). Each batch commits
    the complete counts as a table version named by the batch id.
    """
    paths = stream_paths(spark, root, "stream_release_counts", base)
    rows = stream_extract(spark, root, "care_measures", max_files_per_trigger).select(
        trim_spaces("measure_id").alias("measure_id"),
        utc_day("released_at").alias("release_day"),
        parse_decimal("score").isNotNull().cast("int").alias("numeric"),
    )
    counts = rows.groupBy("measure_id", "release_day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("numeric").cast("bigint").alias("numeric_rows")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_version(batch.select(*COUNT_SCHEMA.fieldNames()), paths.table, batch_id + 1)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    current = read_current(spark, paths.table, COUNT_SCHEMA)
    return current if current is not None else spark.createDataFrame([], COUNT_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_RELEASE_COUNTS_SQL = f"""
SELECT {q.trimmed('measure_id')} AS measure_id, CAST(timezone('UTC', released_at) AS DATE) AS release_day,
    count(*)::BIGINT AS rows, count(*) FILTER (WHERE {q.decimal('score')} IS NOT NULL)::BIGINT AS numeric_rows
FROM care_measures GROUP BY 1, 2"""
