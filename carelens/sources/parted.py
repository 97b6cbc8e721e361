"""Keyed Parquet tables that are updated part by part.

A table is a set of parts, each a folder of files, and a manifest that names
the folder of every part. A merge reads and rewrites only the parts that its
rows fall into and then commits a manifest in which those parts have new
folders. Readers follow the latest committed manifest, so a merge that dies
half-way changes nothing, and one that is repeated under its old version number
starts from the same predecessor. Only the manifest passes through the driver;
choose parts so that there are thousands at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.versioned import commit_version, read_before, read_current

MANIFEST_SCHEMA = "part string, folder string"


def _folders(manifest: DataFrame | None) -> dict[str, str]:
    return {} if manifest is None else {row["part"]: row["folder"] for row in manifest.collect()}


def current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every part in the latest committed version."""
    return _folders(read_current(spark, f"{path}/manifest", MANIFEST_SCHEMA))


def read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the latest committed version; none if there is no version yet."""
    folders = current_parts(spark, path)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def merge_parts(
    changes: DataFrame, part: Column, path: str, version: int, combine: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Merge ``changes`` into the parts they fall into, as version ``version``; returns those parts.

    ``part`` gives a row's part as text that can name a folder. It must follow
    from the key alone. ``combine`` gets the stored and the changed rows of the
    touched parts together and returns what to keep, in the same columns.
    """
    spark = changes.sparkSession
    before = _folders(read_before(spark, f"{path}/manifest", version, MANIFEST_SCHEMA))
    changes = changes.persist()
    touched = sorted(row["part"] for row in changes.select(part.alias("part")).distinct().collect())
    after = dict(before)
    if touched:
        stored = [before[name] for name in touched if name in before]
        rows = spark.read.schema(changes.schema).parquet(*stored).unionByName(changes) if stored else changes
        folder = f"{path}/data/{uuid.uuid4().hex}"
        combine(rows).withColumn("part", part).repartition(F.col("part")).write.partitionBy("part").parquet(folder)
        after |= {name: f"{folder}/part={name}" for name in touched}
    commit_version(spark.createDataFrame(sorted(after.items()), MANIFEST_SCHEMA), f"{path}/manifest", version)
    changes.unpersist()
    return touched
