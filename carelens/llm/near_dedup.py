"""Near-duplicate groups by MinHash with one permutation.

A text is the set of its five-word shingles. One hash of every shingle fills
128 bins with the smallest value that falls into each; an empty bin borrows
from a bin that its own fixed sequence of guesses finds first (optimal
densification). Four bins make a band, and texts that share a band meet in a
bucket. Each bucket proposes two stars of edges, from the document with the
smallest id and from the one with the fewest shingles to all others. The second
links short texts that mainly have a passage in common: whatever is similar to
one of them is more so to the shortest. Among equally short documents every bucket
draws anew, so two similar texts that meet in several buckets don't depend on one
outsider that is the first in all of them. A bucket of n documents yields fewer
than 2 n candidates and never all pairs.
Candidates whose signatures could belong to similar texts are confirmed on
their full shingle sets, and confirmed links are joined into components.

Texts with the same set are one vertex from the start; copies cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import WordCodes, map_documents, read_table, scrambled, staged, window_codes, words

SHINGLE_WORDS = 5
BINS, BAND_BINS = 128, 4
PERCENT = 75
# Least share of equal bins for a full comparison. Texts at 75 % agree on fewer
# than this with a chance below one in a million.
LEAST_AGREEMENT = 0.55

# Most document ids that are broadcast; 8 MB.
MOST_BROADCAST_IDS = 1_000_000

_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_GUESSES = (scrambled(np.arange(BINS * 4096, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(BINS, 4096)


def shingles(text: str | None, coder: WordCodes) -> np.ndarray:
    """The sorted set of shingle codes of a text with A-Z in lower case.

    A text of fewer words is one shingle, a text without words has none.
    """
    codes = coder.of([word.lower() for word in words(text)])
    return np.unique(window_codes(codes, min(SHINGLE_WORDS, len(codes)))) if len(codes) else codes


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest code in each of ``BINS`` equal ranges, empty ranges filled from others."""
    at = np.searchsorted(found, _BIN_STARTS)
    values = found[np.minimum(at, len(found) - 1)]
    full = (at < len(found)) & ((values >> np.uint64(57)).astype(np.int64) == np.arange(BINS))
    empty = np.flatnonzero(~full)
    for guesses in (_GUESSES[:, :32], _GUESSES):
        if len(empty):
            hits = full[guesses[empty]]
            lucky = hits.any(axis=1)
            values[empty[lucky]] = values[guesses[empty[lucky], hits[lucky].argmax(axis=1)]]
            empty = empty[~lucky]
    values[empty] = found[0]
    return values


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the whole set), bands and one byte per bin."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, mix = WordCodes(), np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, coder)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                bins = signature(found)
                bands = np.zeros(BINS // BAND_BINS, np.uint64)
                for column in bins.reshape(-1, BAND_BINS).T:
                    bands = scrambled(bands * mix + column)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bands.astype(np.int64), scrambled(bins).astype(np.uint8).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "bins"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return map_documents(documents, ["text"], sketched, "n_shingles long, set_id binary, bands array<long>, bins binary")


def candidate_edges(vertices: DataFrame) -> DataFrame:
    """Star edges (low, high) of every bucket whose two ends may be similar enough."""
    members = vertices.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    centres = members.groupBy(F.col("band").alias("_band"), F.col("key").alias("_key")).agg(
        F.min("doc_id").alias("_first"),
        F.min(F.struct("n_shingles", F.xxhash64("doc_id", "band", "key"), "doc_id")).alias("_least"),
        F.count("*").alias("_n"),
    )
    edges = (
        members.join(centres.where("_n > 1"), (F.col("band") == F.col("_band")) & (F.col("key") == F.col("_key")))
        .select("doc_id", F.explode(F.array("_first", "_least.doc_id")).alias("centre"))
        .where("centre <> doc_id")
        .select(F.least("centre", "doc_id").alias("low"), F.greatest("centre", "doc_id").alias("high"))
        .distinct()
    )
    for end in ("low", "high"):
        side = vertices.select(F.col("doc_id").alias(f"_{end}"), F.col("n_shingles").alias(f"n_{end}"), F.col("bins").alias(f"bins_{end}"))
        edges = edges.join(side, F.col(end) == F.col(f"_{end}")).drop(f"_{end}")
    sizes_fit = F.least("n_low", "n_high") * 100 >= F.greatest("n_low", "n_high") * PERCENT

    def plausible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, BINS) for c in ("bins_low", "bins_high"))
            yield batch.loc[(low == high).mean(axis=1) >= LEAST_AGREEMENT, ["low", "high"]]

    return edges.where(sizes_fit).select("low", "high", "bins_low", "bins_high").mapInPandas(plausible, "low long, high long")


def confirmed(edges: DataFrame, documents: DataFrame) -> DataFrame:
    """The edges whose full shingle sets overlap in at least ``PERCENT`` % of their union."""
    ends = staged(edges.select(F.explode(F.array("low", "high")).alias("_end")).distinct(), "ends")
    if ends.count() <= MOST_BROADCAST_IDS:
        # Spares moving all texts to find the few that are compared.
        ends = F.broadcast(ends)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordCodes()
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "found": [shingles(text, coder).astype(np.int64) for text in batch["text"]]})

    texts = documents.select("doc_id", "text").join(ends, F.col("doc_id") == F.col("_end"), "left_semi").dropDuplicates(["doc_id"])
    found = staged(texts.mapInPandas(sets, "id long, found array<long>"), "shingle-sets")
    both = edges.join(found.select(F.col("id").alias("low"), F.col("found").alias("a")), "low").join(
        found.select(F.col("id").alias("high"), F.col("found").alias("b")), "high"
    )
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common * 100 >= (F.size("a") + F.size("b") - common) * PERCENT).select("low", "high")


def components(edges: DataFrame) -> DataFrame:
    """(vertex, component): the smallest vertex reachable over ``edges`` (low, high).

    Every round takes the smallest label among a vertex and its neighbours and
    then the label of that label, so the distance covered doubles. Each round's
    labels are written to the shared folder.
    """
    both = staged(edges.select(F.explode(F.array(F.struct("low", "high"), F.struct(F.col("high").alias("low"), F.col("low").alias("high")))).alias("e")).select(F.col("e.low").alias("vertex"), F.col("e.high").alias("other")), "links")
    labels = staged(both.groupBy("vertex").agg(F.least(F.min("other"), F.col("vertex")).alias("component")), "labels")
    while True:
        seen = labels.select(F.col("vertex").alias("other"), F.col("component").alias("near"))
        nearest = both.join(seen, "other").groupBy("vertex").agg(F.min("near").alias("near"))
        closer = labels.join(nearest, "vertex").select("vertex", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("vertex").alias("next"), F.col("component").alias("far"))
        moved = staged(closer.join(jump, "next").select("vertex", "was", F.least("next", "far").alias("component")), "labels")
        labels = moved.select("vertex", "component")
        if moved.where("component < was").isEmpty():
            return labels


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, its own for a
    text without words or a null text. Repeated rows are copies of each other;
    rows with a null doc_id are in no group and stay.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    sketched = staged(sketches(documents), "sketches")
    grouped = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = staged(grouped.groupBy("set_id").agg(F.min("doc_id").alias("first")), "set-classes")
    firsts = classes.select(F.col("first").alias("_first"))
    vertices = grouped.join(firsts, F.col("doc_id") == F.col("_first"), "left_semi").dropDuplicates(["doc_id"])
    edges = staged(candidate_edges(vertices), "candidates")
    linked = components(confirmed(edges, known))
    groups = classes.join(linked, F.col("first") == F.col("vertex"), "left").select(
        F.col("set_id").alias("_set"), F.coalesce("component", "first").alias("_component")
    )
    component = F.coalesce("_component", "doc_id")
    return sketched.join(groups, F.col("set_id") == F.col("_set"), "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.when(F.col("doc_id").isNotNull(), component)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
