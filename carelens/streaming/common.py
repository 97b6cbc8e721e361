"""Shared pieces of the streaming jobs: sources, state folders and running."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelens.session import scratch_root, source_tag
from carelens.sources.extracts import EXTRACT_COLUMNS, extract_schema, select_extract


def _is_dir(spark: SparkSession, path: str) -> bool | None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return fs.getFileStatus(p).isDirectory()


def stream_extract(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream an extract: the folder ``root/<name>`` (or ``<name>.parquet``) of arriving files.

    A single ``<name>.parquet`` file is streamed from its folder through a
    file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(extract_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    base = root.rstrip("/")
    for candidate in (f"{base}/{name}", f"{base}/{name}.parquet"):
        if _is_dir(spark, candidate):
            return select_extract(reader.parquet(candidate), EXTRACT_COLUMNS[name])
    if _is_dir(spark, f"{base}/{name}.parquet") is False:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
        return select_extract(stream, EXTRACT_COLUMNS[name])
    raise FileNotFoundError(f"no extract {name!r} under {root}")


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    table: str
    quarantine: str


def stream_paths(spark: SparkSession, root: str, job: str, base: str | None = None) -> StreamPaths:
    folder = (base or f"{scratch_root(spark)}/carelens/{source_tag(root)}/{job}").rstrip("/")
    return StreamPaths(f"{folder}/checkpoint", f"{folder}/table", f"{folder}/quarantine")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
