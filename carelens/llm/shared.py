"""What several corpus operators need: tables, staging, word codes and running totals."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.session import scratch_root

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def map_documents(documents: DataFrame, columns: list[str], function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` over doc_id and ``columns``; the result holds doc_id and then ``schema``.

    Ids travel as text: beside a null, pandas would round large numbers.
    """
    sent = documents.select(F.col("doc_id").cast("string").alias("doc_id"), *columns)
    return sent.mapInPandas(function, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast("long"))


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` below the shared checkpoint folder and read them back.

    Later steps then read finished files instead of repeating the work, also
    after an executor is lost. Spark deletes the files when its session ends.
    """
    spark = rows.sparkSession
    folder = f"{scratch_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def running_totals(
    rows: DataFrame, group: str, order: list[str], value: str, into: str, rows_per_bucket: int = 5_000, ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by a hash bucket of ``order``, then by
    ``order``. Sums run inside the buckets and each bucket adds the total of
    those before it, so a group of any size is spread over many tasks. ``rows``
    is read twice and should be staged; ``group`` must not be null and
    ``order`` should tell rows apart. ``ties`` only order rows that are equal in
    ``order``; they have no say in the buckets.
    """
    buckets = max(1, rows.count() // rows_per_bucket)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = (Window.unboundedPreceding, -1)
    totals = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at")).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_group",
        "_at",
        F.coalesce(F.sum("_total").over(Window.partitionBy("_group").orderBy("_at").rowsBetween(*before)), F.lit(0)).alias("_offset"),
    )
    inside = F.coalesce(F.sum(value).over(Window.partitionBy(group, "_bucket").orderBy(*order, *ties).rowsBetween(*before)), F.lit(0))
    return (
        dealt.withColumn("_inside", inside)
        .join(offsets, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(into, (F.col("_offset") + F.col("_inside")).cast("long"))
        .drop("_bucket", "_inside", "_group", "_at", "_offset")
    )


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; ``bytes.split`` knows the same white space as ``WORD``."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordCodes(dict):
    """64-bit codes of words, remembered up to ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return code

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers that spreads every input bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Rolling hashes: one 64-bit code for every window of ``length`` words."""
    n = max(0, len(codes) - length + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    return scrambled(rolled)
