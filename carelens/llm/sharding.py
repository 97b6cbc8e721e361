"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone. No
table of shards is kept, and adding a shard moves only the documents that the
new shard takes (Lamping and Veach, 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from carelens.llm.shared import read_table, running_totals, scrambled, staged


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards`` - 1."""
    state = scrambled(keys.astype(np.uint64))
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(shards: int):
    """A column function from a long key to its shard; a null key counts as 0."""

    @pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return lambda key: shard(F.coalesce(key, F.lit(0)).cast("long"))


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document with its shard, its place there and its shard after growing by one.

    ``slot`` numbers the documents of a shard from 0 without gaps; no shard is
    numbered in a single task. A null text has no bytes and a null checksum
    counts as that of an empty text. Repeated rows share a shard and get slots
    of their own; a null doc_id goes where key 0 goes.
    """
    text = F.coalesce("text", F.lit(""))
    sized = staged(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(shards)("doc_id").alias("shard"),
            shard_of(shards + 1)("doc_id").alias("grown_shard"),
            F.monotonically_increasing_id().alias("_row"),
            F.lit(1).alias("_one"),
        ),
        "shards",
    )
    numbered = running_totals(sized, "shard", ["doc_id", "text_crc32", "_row"], "_one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 24 shards by their id."""
    return assign_shards(read_table(spark, root, "documents"))
