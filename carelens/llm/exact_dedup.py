"""Exact deduplication that no large group of copies can slow down.

Texts are combined in three stages, each comparing whole texts beside their
digest: inside each input partition, then per salt, then over all salts. Every
stage leaves at most one row per text and partition or salt, so a text that a
third of all documents share never meets in one task. Only texts found more
than once are kept from this; the documents then look their group up by two
independent hashes of 256 and 64 bits, without moving texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import read_table, staged


def copy_groups(documents: DataFrame, salts: int = 16) -> DataFrame:
    """Texts that occur more than once: text_sha256, checksum, keep_id, group_size."""
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    # All rows of an input partition get one salt, so that Spark's map-side
    # aggregation is the local stage and leaves one row per text.
    salted = keyed.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    per_salt = salted.groupBy("text_sha256", "text", "salt").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    whole = per_salt.groupBy("text_sha256", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return whole.where("group_size > 1").select("text_sha256", F.xxhash64("text").alias("checksum"), "keep_id", "group_size")


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their characters are; a null text counts as
    empty. Of equal texts the one with the largest doc_id stays. Rows that
    repeat the id and text of the one that stays are marked kept as well; a
    null doc_id only stays when its text has no other id.
    """
    text = F.coalesce("text", F.lit(""))
    groups = staged(copy_groups(documents), "copies").select(
        F.col("text_sha256").alias("_digest"), F.col("checksum").alias("_checksum"), F.col("keep_id").alias("_keep"), "group_size"
    )
    members = documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("checksum"))
    found = members.join(groups, (F.col("text_sha256") == F.col("_digest")) & (F.col("checksum") == F.col("_checksum")), "left")
    copied = F.col("group_size").isNotNull()
    return found.select(
        "doc_id",
        F.when(copied, F.col("_keep")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (~copied | F.col("doc_id").eqNullSafe(F.col("_keep"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Mark the copies among all documents."""
    return mark_copies(read_table(spark, root, "documents"))


# The same marks from one window per text, for comparison on small tables.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
