"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into tokens. Each tokenization is a sparse
matrix with a row per token and a column per byte, and the product of one with
the other transposed holds the tokens that share bytes, with how many. Where
tokens of both end at the same byte, a group ends; the same product over groups
instead of bytes holds all tokens that share a group, a looser link that also
joins tokens side by side.

How often two vocabulary entries are linked over the whole corpus tells good
links from chance ones. The table of those counts is bounded by the two
vocabularies but large; its frequent entries go to every task, the others are
joined by entry.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.packing import BYTE_CHARACTERS
from carelens.llm.shared import read_table, staged

# Most id pairs whose counts are sent to every task; about 17 MB.
FREQUENT_PAIRS = 1_000_000
# Texts are aligned together up to this many characters; a longer one is alone.
CHUNK_CHARS = 1 << 18
# Matrix rows are multiplied together up to this many entries.
PRODUCT_ENTRIES = 1 << 18

# How the byte-level vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Csr:
    """A sparse 0/1 matrix: row i has ones in columns ``columns[starts[i]:starts[i + 1]]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, width: int):
        self.starts, self.columns, self.width = starts, columns, width

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Csr:
        """Each row covers the next ``lengths[i]`` columns."""
        starts = np.concatenate(([0], np.cumsum(lengths)))
        return cls(starts, np.arange(starts[-1], dtype=np.int32), int(starts[-1]))

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> Csr:
        """Each row has its one entry in column ``labels[i]``."""
        return cls(np.arange(len(labels) + 1), labels.astype(np.int32), width)

    def transposed(self) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Csr(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def row_products(left: Csr, right: Csr) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of ``left`` times ``right``, by row and column.

    A row of the product adds up the rows of ``right`` that the row of ``left``
    names. Rows are taken in blocks, so memory follows the longest row of the
    product and not their sum.
    """
    sizes = np.diff(right.starts)
    work = np.concatenate(([0], np.cumsum(sizes[left.columns])))[left.starts]
    first, last = 0, len(left.starts) - 1
    while first < last:
        end = max(first + 1, int(np.searchsorted(work, work[first] + PRODUCT_ENTRIES, side="right")) - 1)
        named = left.columns[left.starts[first] : left.starts[end]]
        rows = np.repeat(np.arange(first, end), np.diff(left.starts[first : end + 1]))
        n = sizes[named]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        keys = np.repeat(rows, n) * right.width + right.columns[np.repeat(right.starts[named], n) + within]
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        yield keys[new] // right.width, keys[new] % right.width, np.diff(np.append(new, len(keys)))
        first = end


class Alignment:
    """Two tokenizations of the same bytes, given as token lengths."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.bytes_a, self.bytes_b = Csr.of_runs(lengths_a), Csr.of_runs(lengths_b)
        ends_a, ends_b = self.bytes_a.starts[1:], self.bytes_b.starts[1:]
        ends = np.zeros(self.bytes_a.width + 1, bool)
        ends[ends_a] = True
        self.group_ends = ends_b[ends[ends_b]]
        self.group_a, self.group_b = np.searchsorted(self.group_ends, ends_a), np.searchsorted(self.group_ends, ends_b)

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Links (token of A, token of B, shared bytes) between tokens that share bytes."""
        return row_products(self.bytes_a, self.bytes_b.transposed())

    def groupmates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Links (token of A, token of B, 1) between tokens that share a group."""
        n = len(self.group_ends)
        return row_products(Csr.of_labels(self.group_a, n), Csr.of_labels(self.group_b, n).transposed())


class TokenizerPair:
    """A byte-level vocabulary (A) and a piece vocabulary (B), with the bytes of every entry."""

    def __init__(self, file_a: str, file_b: str):
        import sentencepiece
        import tiktoken

        with open(file_a, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        byte_of = {chr(BYTE_CHARACTERS.get(byte, byte)): byte for byte in range(256)}
        entries = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in content["model"]["vocab"].items() if entry not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=entries, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = entry
        pieces = ((self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces]
        self.lengths_a, self.lengths_b = (np.fromiter(map(len, table), np.int64, len(table)) for table in (self.bytes_a, self.bytes_b))
        self.digits_a, self.digits_b = digit_rows(len(self.bytes_a)), digit_rows(len(self.bytes_b))

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text; none where B doesn't give the text's bytes back. A always does."""
        ids_a, ids_b = [], self.b.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            if not text or b"".join(map(self.bytes_b.__getitem__, ids_b[i])) != f" {text}".encode():
                ids_b[i] = []
            ids_a.append(self.a.encode_ordinary(f" {text}") if ids_b[i] else [])
        return ids_a, ids_b


@lru_cache(maxsize=1)
def tokenizer_pair(file_a: str, file_b: str) -> TokenizerPair:
    """The worker's own tokenizers, kept from one task to the next."""
    return TokenizerPair(file_a, file_b)


def digit_rows(n: int) -> np.ndarray:
    """The decimal digits of 0 .. n - 1 as rows of characters, zero bytes in front, with room for a mark at the end."""
    width = len(str(max(n - 1, 0)))
    return np.array([str(i).rjust(width, "\0").encode() + b"\1" for i in range(n)], f"S{width + 1}").view(np.uint8).reshape(n, width + 1)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists in turn, and where each list starts (and the last ends)."""
    starts = np.concatenate(([0], np.cumsum([*map(len, lists)], dtype=np.int64)))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(starts[-1])), starts


def written_groups(pair: TokenizerPair, ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The alignment as text, ``a1,a2|b1;a3|b2,b3;``, and where each group's part ends in it."""
    n_groups = len(found.group_ends)
    in_a, in_b = np.bincount(found.group_a, minlength=n_groups), np.bincount(found.group_b, minlength=n_groups)
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    place_a = np.arange(len(ids_a)) + before_b[found.group_a]
    place_b = np.arange(len(ids_b)) + (before_a + in_a)[found.group_b]
    width = max(pair.digits_a.shape[1], pair.digits_b.shape[1])
    rows = np.zeros((len(ids_a) + len(ids_b), width), np.uint8)
    rows[place_a, width - pair.digits_a.shape[1] :] = pair.digits_a[ids_a]
    rows[place_b, width - pair.digits_b.shape[1] :] = pair.digits_b[ids_b]
    rows[:, -1] = ord(",")
    rows[before_a + before_b + in_a - 1, -1] = ord("|")
    last = before_a + before_b + in_a + in_b - 1
    rows[last, -1] = ord(";")
    seen = rows != 0
    return rows[seen], np.cumsum(seen.sum(axis=1))[last]


def align_texts(pair: TokenizerPair, texts: list[str | None]) -> dict[str, pa.Array]:
    """The columns n_a, n_b, n_groups, n_group_links, groups and links of the texts."""
    lists_a, lists_b = pair.encode(texts)
    (ids_a, starts_a), (ids_b, starts_b) = flat(lists_a), flat(lists_b)
    found = Alignment(pair.lengths_a[ids_a], pair.lengths_b[ids_b])
    text_of_a = np.repeat(np.arange(len(texts)), np.diff(starts_a))

    # Links of all texts in one sorted list, each text's behind those before it.
    n_links = len(pair.bytes_a) * len(pair.bytes_b)
    links = [np.zeros(0, np.int64)]
    links += [text_of_a[a] * n_links + ids_a[a] * len(pair.bytes_b) + ids_b[b] for a, b, _ in found.overlaps()]
    links = np.sort(np.concatenate(links))
    link_starts = np.searchsorted(links, np.arange(len(texts) + 1) * n_links)
    mates = np.zeros(len(texts), np.int64)
    for a, _, _ in found.groupmates():
        mates += np.bincount(text_of_a[a], minlength=len(texts))

    # Groups never cross texts: both tokenizations of a text end with it.
    groups_before = np.concatenate(([0], found.group_a + 1))[starts_a]
    written, part_ends = written_groups(pair, ids_a, ids_b, found)
    text_ends = np.concatenate(([0], part_ends))[groups_before]
    content = written.tobytes()
    return {
        "n_a": pa.array(np.diff(starts_a)),
        "n_b": pa.array(np.diff(starts_b)),
        "n_groups": pa.array(np.diff(groups_before)),
        "n_group_links": pa.array(mates),
        "groups": pa.array([content[start : max(start, end - 1)].decode() for start, end in zip(text_ends[:-1], text_ends[1:], strict=True)], pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(link_starts.astype(np.int32)), pa.array(links % n_links)),
    }


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK_CHARS`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > CHUNK_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text or "")
    if first < len(texts):
        yield first, len(texts)


def align_tokens(documents: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_group_links, groups, links.

    A reads the text behind one space, which B adds itself. ``groups`` writes the
    alignment out, as ``a1,a2|b1;a3|b2,b3`` with the ids of A and B. ``links``
    holds, for every two tokens that share bytes, the id of A times the size of
    B's vocabulary plus the id of B, in ascending order. ``n_group_links`` counts
    the token pairs that share a group.

    A text that is null, empty, or not given back byte for byte by both
    tokenizers has no tokens. Long texts are read whole, repeated rows and null
    ids are documents like others.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(file_a, file_b)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for first, end in chunks(texts):
                yield pa.RecordBatch.from_pydict({"doc_id": ids.slice(first, end - first), **align_texts(pair, texts[first:end])})

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_group_links long, groups string, links array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, schema)


def link_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``PRODUCT_ENTRIES`` links; the links of one text stay together."""
    starts, first = batch.column("links").offsets.to_numpy(), 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PRODUCT_ENTRIES, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def count_links(links: DataFrame, size_b: int) -> DataFrame:
    """link, n, is_best: how often ``links`` hold each id pair, and whether none of its B id has more."""
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = staged(counts, "link-counts").withColumn("_b", F.col("link") % size_b)
    most = counts.groupBy(F.col("_b").alias("_best_b")).agg(F.max("n").alias("_most"))
    return counts.join(most, F.col("_b") == F.col("_best_b")).select("link", "n", (F.col("n") == F.col("_most")).alias("is_best"))


def weigh_links(aligned: DataFrame, size_b: int, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``links`` by n_links, n_best and count_sum.

    A link's count is how many links of ``aligned`` hold the same two ids.
    ``n_best`` links have the highest count of their B id, ``count_sum`` adds the
    counts of all. ``aligned`` is read several times and should be staged.
    """
    spark = aligned.sparkSession
    counts = staged(count_links(aligned, size_b), "weighed-links")

    # The smallest count, on a scale of eighths of powers of two, that leaves at
    # most ``frequent_pairs`` pairs.
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    cut = int(np.searchsorted(np.cumsum([row["count"] for row in levels]), frequent_pairs, side="right"))
    lowest = levels[cut - 1]["level"] if cut else 1 << 20
    common = counts.where(level >= lowest).toPandas().sort_values("link")
    table = spark.sparkContext.broadcast((common["link"].to_numpy(np.int64), common["n"].to_numpy(np.int64), common["is_best"].to_numpy(bool)))
    kept = [name for name in aligned.columns if name != "links"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, is_best = table.value
        # A last entry that no link has, for those beyond all others.
        links, n, is_best = np.append(links, -1), np.append(n, 0), np.append(is_best, False)
        for part in (part for batch in batches for part in link_parts(batch)):
            column = part.column("links")
            starts = column.offsets.to_numpy().astype(np.int64)
            found = column.values.to_numpy()[starts[0] : starts[-1]]
            starts = starts - starts[0]
            at = np.searchsorted(links[:-1], found)
            known = links[at] == found
            sums = [np.concatenate(([0], np.cumsum(np.where(known, values[at], 0), dtype=np.int64)))[starts] for values in (is_best, n)]
            rare = np.concatenate(([0], np.cumsum(~known)))[starts].astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {name: part.column(name) for name in kept}
                | {"n_links": pa.array(np.diff(starts)), "best": pa.array(np.diff(sums[0])), "total": pa.array(np.diff(sums[1]))}
                | {"rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(found[~known]))}
            )

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in aligned.schema if field.name != "links")
    partial = staged(
        aligned.mapInArrow(summed, f"{schema}, n_links long, best long, total long, rare array<long>").withColumn("_row", F.monotonically_increasing_id()), "partial-links"
    )
    rest = (
        partial.select("_row", F.explode("rare").alias("link"))
        .join(counts.where(level < lowest), "link")
        .groupBy(F.col("_row").alias("_rest_row"))
        .agg(F.count_if("is_best").alias("_rest_best"), F.sum("n").alias("_rest_total"))
    )
    return partial.join(rest, F.col("_row") == F.col("_rest_row"), "left").select(
        *kept,
        "n_links",
        (F.col("best") + F.coalesce("_rest_best", F.lit(0))).alias("n_best"),
        (F.col("total") + F.coalesce("_rest_total", F.lit(0))).alias("count_sum"),
    )


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def summarize_alignments(documents: DataFrame, file_a: str, file_b: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """One row per document with the counts of ``align_tokens`` and ``weigh_links``.

    ``groups_sha256`` is a digest of the written alignment, empty without tokens.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(documents, file_a, file_b).select("doc_id", "n_a", "n_b", "n_groups", "n_group_links", digest, "links")
    weighed = weigh_links(staged(aligned, "alignments"), len(tokenizer_pair(file_a, file_b).bytes_b), frequent_pairs)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def document_alignments(spark: SparkSession, root: str, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Align the tokens of all documents; the tokenizer files default to those below TOKENIZER_DIR."""
    default_a, default_b = default_tokenizers()
    return summarize_alignments(read_table(spark, root, "documents"), file_a or default_a, file_b or default_b)
