"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, root) that works on all documents its
predecessor kept. ``run`` writes every stage's result to the shared checkpoint
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import exact_dedup, kneser_ney, mixing, near_dedup, packing
from carelens.llm.shared import read_table, staged


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``verdicts`` (doc_id, kept) doesn't reject, with their columns."""
    rejected = verdicts.where("NOT kept").select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents unlike the trusted text of their language."""
    return _keep(docs, kneser_ney.classify_quality(docs, read_table(spark, root, "labels")))


def one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return _keep(docs, exact_dedup.mark_copies(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _keep(docs, near_dedup.near_duplicates(docs))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights; a document may recur or lose passages."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences."""
    return packing.training_sequences(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", good_text),
    ("exact deduplication", one_copy),
    ("near deduplication", one_of_each_group),
    ("source mixing", weighted_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
