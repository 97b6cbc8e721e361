"""Versioned Parquet tables: replace a table's content without reading and
overwriting the same folder in one job.

Each commit writes a complete new version under ``<path>/v=<number>``; Spark's
``_SUCCESS`` marker, written when the job commits, makes a version visible.
Readers take the greatest committed version, so a job that dies half-way
leaves the previous version in force, and rewriting a version number (a
replayed stream batch) replaces it whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished Parquet write left its ``_SUCCESS`` marker in ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write committed, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                try:
                    versions.append(int(name[2:]))
                except ValueError:
                    continue
    return sorted(versions)


def read_current(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The greatest committed version, or ``None`` if the table has none."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]}")


def read_before(spark: SparkSession, path: str, version: int, schema) -> DataFrame | None:
    """The greatest committed version below ``version``, or ``None``.

    A replayed batch rebuilds its version from the same predecessor, so the
    result is identical, and no job ever reads the folder it overwrites.
    """
    earlier = [v for v in committed_versions(spark, path) if v < version]
    if not earlier:
        return None
    return spark.read.schema(schema).parquet(f"{path}/v={earlier[-1]}")


def commit_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` (replacing any earlier attempt) and read it back."""
    target = f"{path}/v={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def next_version(spark: SparkSession, path: str) -> int:
    versions = committed_versions(spark, path)
    return (versions[-1] + 1) if versions else 0


def unused_version(spark: SparkSession, path: str) -> int:
    """A version number above all under ``path``, those that never committed included."""
    fs, root = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), default=-1) + 1


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Make a version that several writes filled visible, once all of them are done."""
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(marker).close()


def stage_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new place below ``folder`` and read it back; Spark deletes it when its session ends."""
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, p = _fs(spark, path)
    fs.deleteOnExit(p)
    return spark.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling run has just made."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)
