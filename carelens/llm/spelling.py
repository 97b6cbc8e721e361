"""Grouping words that differ by one letter under their most frequent spelling.

Words are compared by how often they hold each letter. The squared distance of
two such count vectors is two after one replaced letter and one after one letter
more or less. Blocks of vectors, taken by word length, are multiplied with
themselves and the next length, which gives the distances of all their pairs at
once; pairs close enough are then compared letter by letter.

Only words that may be near meet in a block. One edit changes the counts of at
most two letters, so if the letters are dealt into five sets, the counts of some
three sets stay the same. Each choice of three sets is a table of blocks with
equal counts in them, and no pair is missed. A block too large for one task is
cut into parts that meet in pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import read_table, scrambled, staged

# Fewest letters and uses of a word.
LEAST_LETTERS, LEAST_USES = 5, 3
# A form is at least this many times as frequent as the spellings under it.
FORM_RATIO = 2
# One in so many uses loses a letter, as a stream of typing errors would.
ERROR_EVERY = 97

LETTER_SETS, EQUAL_SETS = 5, 3
# Most words of a block that are compared in one piece, twice as many if the block is cut.
BLOCK_WORDS = 2_000
# Small blocks are multiplied together up to this many words.
PRODUCT_WORDS = 256
# Most different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

_RUNS = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")


def with_errors(found: Counter[str], doc_id: int | None) -> Iterator[tuple[str, int]]:
    """The words of a document as typed: the checksum of id and word decides which lose a letter, and where."""
    start = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
    for word, n in found.items():
        code = zlib.crc32(word.encode(), start)
        if code % ERROR_EVERY == 0:
            at = code % len(word)
            word = word[:at] + word[at + 1 :]
            if len(word) < LEAST_LETTERS:
                continue
        yield word, n


def count_words(documents: DataFrame) -> DataFrame:
    """word and n, its uses in all documents, for words with enough letters and uses."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})
            total.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                found = Counter(_RUNS.findall((text.as_py() or "").encode().lower().decode()))
                for word, n in with_errors(found, doc_id.as_py()):
                    total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    parts = documents.select("doc_id", "text").mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word holds each of the first 256 characters."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    rows = np.repeat(np.arange(len(words)) * 256, [*map(len, words)])
    return np.bincount(rows + letters, minlength=len(words) * 256).reshape(-1, 256)


def blocked(words: DataFrame) -> DataFrame:
    """Each word (with its n) once for every table, with the ``block`` it falls into there."""
    weights = scrambled(np.arange(1, 257, dtype=np.uint64)).astype(np.int64)
    tables = [*combinations(range(LETTER_SETS), EQUAL_SETS)]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())
            sets = [counts[:, part::LETTER_SETS] @ weights[part::LETTER_SETS] for part in range(LETTER_SETS)]
            keys = np.zeros((len(counts), len(tables)), np.uint64)
            for table, chosen in enumerate(tables):
                for part in chosen:
                    keys[:, table] = scrambled(keys[:, table] * np.uint64(31) + sets[part].astype(np.uint64) + np.uint64(table))
            starts = np.arange(len(counts) + 1, dtype=np.int32) * len(tables)
            blocks = pa.ListArray.from_arrays(pa.array(starts), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "n": batch.column("n"), "blocks": blocks})

    return words.mapInArrow(keyed, "word string, n long, blocks array<long>").select("word", "n", F.explode("blocks").alias("block"))


def near_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of words that differ by exactly one letter inserted, deleted or replaced, each pair once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    counts = letter_counts(words[order].tolist())
    counts = counts[:, counts.any(axis=0)].astype(np.float32)
    norms = (counts * counts).sum(axis=1)
    letters = np.frombuffer("".join(words[order]).encode("latin-1"), np.uint8)
    sizes = np.bincount(lengths)
    first, at, blocks = 0, 0, {}
    for length in np.flatnonzero(sizes):
        n = sizes[length]
        blocks[length] = (order[first : first + n], counts[first : first + n], norms[first : first + n], letters[at : at + n * length].reshape(n, length))
        first, at = first + n, at + n * length
    found = [np.zeros((2, 0), np.int64)]
    for length, (places, x, squares, spelled) in blocks.items():
        for other in (length, length + 1):
            if other not in blocks:
                continue
            places_2, x_2, squares_2, spelled_2 = blocks[other]
            distance = squares[:, None] + squares_2[None, :] - 2 * (x @ x_2.T)
            i, j = np.nonzero((distance > 0.5) & (distance < 2.5))
            if other == length:
                i, j = i[i < j], j[i < j]
                near = (spelled[i] != spelled_2[j]).sum(axis=1) == 1
            else:
                # As many letters agree from the front and from the back as the shorter word has.
                front = np.cumprod(spelled[i] == spelled_2[j, :-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
                back = np.cumprod((spelled[i] == spelled_2[j, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
                near = front + back >= length
            found.append(np.stack((places[i[near]], places_2[j[near]])))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, near, near_n: every word with each word one letter away from it.

    ``words`` (word, n) is read twice and should be staged.
    """
    members = blocked(words)
    sizes = staged(members.groupBy("block").count().where("count > 1").withColumnRenamed("block", "_block"), "block-sizes")
    parts = F.ceil(F.col("count") / block_words).cast("int")
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    # A block in one part is one group; of several parts, each two make a group.
    meetings = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1), lambda other: F.struct(F.least(other, "_part").alias("low"), F.greatest(other, "_part").alias("high")))
    dealt = members.join(sizes, F.col("block") == F.col("_block")).withColumns({"_parts": parts, "_part": part})
    groups = (
        dealt.select("word", "n", "block", F.explode(meetings).alias("_meeting"))
        .groupBy("block", "_meeting")
        .agg(F.collect_list(F.struct("word", "n")).alias("members"))
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            starts = column.offsets.to_numpy()
            words, n = column.values.field("word"), column.values.field("n").to_numpy()
            first = 0
            while first < len(starts) - 1:
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + PRODUCT_WORDS, side="right")) - 1)
                here = slice(starts[first], starts[last])
                together, at = np.unique(np.array(words[here].to_pylist(), object), return_index=True)
                uses, (i, j) = n[here][at], near_pairs(together)
                i, j = np.concatenate((i, j)), np.concatenate((j, i))
                yield pa.RecordBatch.from_pydict(
                    {"word": pa.array(together[i], pa.string()), "near": pa.array(together[j], pa.string()), "near_n": pa.array(uses[j], pa.int64())}
                )
                first = last

    return groups.select("members").mapInArrow(compared, "word string, near string, near_n long").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last word reached from ``forms`` (word, form), for every word that has a form.

    Every round doubles the steps taken. Uses at least double from a word to its
    form, so few rounds are needed and no path returns.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("_from"), F.col("root").alias("_next"))
        moved = staged(reached.join(further, F.col("root") == F.col("_from"), "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "roots")
        reached = moved.select("word", "root")
        if moved.where("_next IS NOT NULL").isEmpty():
            return reached


def group_spellings(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one letter away (of equals the first in
    code-point order), if it has at least twice the uses; ``root`` is where
    following forms ends. A null or empty text has no words, long texts are read
    whole, and repeated rows count again. A null doc_id counts as no digits.
    """
    words = staged(count_words(documents), "word-counts")
    best = near_words(words, block_words).groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("_best")
    )
    frequent = -F.col("_best.minus_n") >= FORM_RATIO * F.col("n")
    judged = words.join(best, F.col("word") == F.col("_word"), "left").select(
        "word",
        F.when(frequent, F.col("_best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("_best.minus_n")).alias("form_n"),
    )
    judged = staged(judged, "forms")
    roots = follow_forms(judged.where("form IS NOT NULL")).withColumnRenamed("word", "_word")
    return judged.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Group the spelling variants in all documents."""
    return group_spellings(read_table(spark, root, "documents"))
