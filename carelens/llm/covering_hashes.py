"""Near duplicates by fingerprints of 64 bits, without losing a link.

A text's fingerprint holds, bit by bit, what most hashes of its four-word
shingles have there, so similar texts differ in few bits. Fingerprints link
when they differ in at most four.

31 tables each compare about half of the bits. Bit i belongs to the tables v
whose binary product with a five-bit label of i is odd. Any four bits leave
some v whose product with all their labels is even, so two fingerprints that
differ in those four agree in that table: no link can be missed.

Texts with the same fingerprint are one vertex, so copies cost nothing. The
fingerprints of a bucket are compared in the task that holds it, and only a
tree of links leaves it. A bucket too large for that is linked through the
points at most two bits away from its members instead: two fingerprints link
exactly if they share such a point, and only so many can share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.near_dedup import components
from carelens.llm.shared import read_table, staged, words

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
# Most fingerprints of a bucket that one task compares; 160 KB.
BUCKET_SIZE = 20_000

_LABELS = [1 + i % (2 ** (RADIUS + 1) - 1) for i in range(64)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


# The bits that each table compares.
MASKS = [_signed(sum(1 << i for i, label in enumerate(_LABELS) if (label & v).bit_count() % 2)) for v in range(1, 2 ** (RADIUS + 1))]
# All patterns of at most half the radius.
STEPS = [_signed(sum(1 << i for i in bits)) for n in range(RADIUS // 2 + 1) for bits in combinations(range(64), n)]


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text with A-Z in lower case, as a signed number.

    Every shingle counts as often as it occurs. A text of fewer words is one
    shingle; without words the fingerprint is zero.
    """
    found = [word.lower() for word in words(text)]
    if not found:
        return 0
    joined = b" ".join(found)
    ends = (np.cumsum([*map(len, found)]) + np.arange(len(found))).tolist()
    width = min(SHINGLE_WORDS, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[start:end], SEED) for start, end in zip([0, *(end + 1 for end in ends[:-width])], ends[width - 1 :], strict=True)]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[first : first + (1 << 16)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every document."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(taken, "doc_id long, fingerprint long")


def linked_groups(members: np.ndarray) -> Iterator[np.ndarray]:
    """Split fingerprints into groups that hang together by links; single ones are left out."""
    rest = members
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        waiting = reached[0]
        while len(waiting) and len(rest):
            near = np.zeros(len(rest), bool)
            for first in range(0, len(waiting), 64):
                differing = (waiting[first : first + 64, None] ^ rest[None, :]).view(np.uint64)
                near |= (np.bitwise_count(differing) <= RADIUS).any(axis=0)
            waiting, rest = rest[near], rest[~near]
            reached.append(waiting)
        if len(reached) > 1 and len(reached[1]):
            yield np.concatenate(reached)


def _edges(group: DataFrame) -> DataFrame:
    """Links (low, high) from the first member of each list ``members`` to the others."""
    pairs = group.select(F.array_min("members").alias("low"), F.explode("members").alias("high"))
    return pairs.where("low <> high")


def links(points: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Pairs (low, high) that join the same ``fingerprint`` values as all links between them do."""
    tables = F.array(*[F.struct(F.lit(v).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for v, mask in enumerate(MASKS)])
    members = points.select("fingerprint", F.explode(tables).alias("_at")).select("fingerprint", "_at.table", "_at.key")
    buckets = staged(members.groupBy("table", "key").count().where("count > 1"), "buckets")

    def in_buckets(condition: str) -> DataFrame:
        return members.join(buckets.where(condition).drop("count"), ["table", "key"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            starts, values = column.offsets.to_numpy(), column.values.to_numpy()
            groups = [g for start, end in zip(starts[:-1], starts[1:], strict=True) for g in linked_groups(values[start:end])]
            yield pa.RecordBatch.from_pydict({"members": pa.array(groups, pa.list_(pa.int64()))})

    gathered = in_buckets(f"count <= {bucket_size}").groupBy("table", "key").agg(F.collect_list("fingerprint").alias("members"))
    small = _edges(gathered.select("members").mapInArrow(compared, "members array<long>"))
    crowded = in_buckets(f"count > {bucket_size}").select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(F.lit(STEPS)).alias("_step")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_step")).alias("point"))
    large = _edges(around.groupBy("point").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return small.unionByName(large).distinct()


def group_fingerprints(documents: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links. Null and empty
    texts share the fingerprint zero and link like any other. Long texts are read
    whole, repeated rows are copies of each other; rows with a null doc_id get a
    fingerprint but no group.
    """
    found = staged(fingerprints(documents), "fingerprints")
    points = staged(found.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    labels = components(staged(links(points, bucket_size), "fingerprint-links"))
    named = points.join(labels, F.col("fingerprint") == F.col("vertex"), "left").select(
        F.col("fingerprint").alias("_point"), "first", F.coalesce("component", "fingerprint").alias("_label")
    )
    named = staged(named, "labelled-fingerprints")
    smallest = named.groupBy(F.col("_label").alias("_group")).agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, F.col("_label") == F.col("_group")).select("_point", "component_id")
    return found.join(groups, F.col("fingerprint") == F.col("_point"), "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by their fingerprints."""
    return group_fingerprints(read_table(spark, root, "documents"))
