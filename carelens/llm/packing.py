"""Packing tokenized documents into training sequences of fixed length.

A document longer than a sequence is cut into whole sequences and a rest. All
other pieces are packed by length alone: there are at most as many lengths as a
sequence has tokens, so the number of pieces of each length is all that the
plan needs, at any size of the corpus. Pieces above a third of a sequence are
matched first, the longest with the longest that fits, so at most two of them
share a sequence. Shorter pieces then go, longest first, where the least room
is left. The plan treats equal sequences as one run; pieces find their place in
it by their number among those of their length.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import map_documents, read_table, running_totals, staged

SEQUENCE_TOKENS = 2048
# Token that ends every document.
END_ID = 0


# Where a plain letter meets one of these marks, the tokenizer always splits.
SPLIT = re.compile(rb"(?<=[a-z])(?=[.,!?;:$#%&*])")
# Byte-level vocabularies write a byte as the character of that number where it is
# visible, and number the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_words(text: str | None) -> list[bytes]:
    """Stretches of a text that can be tokenized one by one.

    The tokenizer lowers letters and drops white space itself; doing so first
    leaves fewer different stretches. Its special tokens are matched before
    that, so texts that may hold one keep their case.
    """
    raw = text.encode("utf-8", "replace") if text else b""
    return SPLIT.sub(b" ", raw if b"<|" in raw else raw.lower()).split()


class WordIds(dict):
    """Token ids of words as 32-bit integers, remembered up to ``limit`` words."""

    def __init__(self, file: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(file), limit
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        text = word.decode()
        if text.isalpha() and text.islower() and max(text) < "\u0250" and len(text) < 100:
            # One lower-case Latin word passes the tokenizer's first steps unchanged.
            ids = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = self[word] = array("I", ids).tobytes()
        return packed


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    """The worker's own word ids, kept from one task to the next."""
    return WordIds(file)


def tokenized(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_type: str = "<u4") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids.

    ``ids`` are packed as numbers of the numpy type ``id_type``.

    The tokenizer never joins across white space, so a text's ids are those of
    its words in turn and each word is tokenized once per worker.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer_file)
        step, end = 4 * capacity, np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packed = b"".join(map(ids.__getitem__, tokenizer_words(text))) + end
                rows += [(doc_id, i // step, i // 4, np.frombuffer(packed[i : i + step], "<u4").astype(id_type).tobytes()) for i in range(0, len(packed), step)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])

    cut = map_documents(documents, ["text"], pieces, "piece int, start long, ids binary")
    return cut.withColumn("length", (F.octet_length("ids") / np.dtype(id_type).itemsize).cast("long"))


class LengthPlan:
    """Places for pieces of given lengths, ``counts[length]`` of each.

    ``places`` holds (length, first, n, sequence, per_sequence, offset): the
    pieces number first .. first + n - 1 of that length go to the sequences
    from ``sequence`` on, ``per_sequence`` of them to each, from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {length: n for length, n in counts.items() if n > 0}
        self.given = dict.fromkeys(self.left, 0)
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        # Runs of sequences with equal room, as (first sequence, count).
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self._match_large()
        self._fit_small()

    def _open(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.runs:
                insort(self.rooms, room)
                self.runs[room] = []
            self.runs[room].append((sequence, count))

    def _put(self, length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.places.append((length, self.given[length], n, sequence, per_sequence, offset))
        self.given[length] += n
        self.left[length] -= n

    def _match_large(self) -> None:
        """Pieces above a third of the capacity: the longest with the longest that fits."""
        waiting = sorted(length for length in self.left if 3 * length > self.capacity)
        while waiting:
            long = waiting[-1]
            at = bisect_right(waiting, self.capacity - long) - 1
            if at >= 0 and waiting[at] == long and self.left[long] == 1:
                at -= 1
            partner = waiting[at] if at >= 0 else None
            n = self.left[long] if partner is None else self.left[long] // 2 if partner == long else min(self.left[long], self.left[partner])
            self._put(long, n, self.sequences, 1, 0)
            if partner is not None:
                self._put(partner, n, self.sequences, 1, long)
            self._open(self.capacity - long - (partner or 0), self.sequences, n)
            self.sequences += n
            waiting = [length for length in waiting if self.left[length]] if not self.left[long] or not self.left[partner or long] else waiting

    def _fit_small(self) -> None:
        """The other pieces, longest first, where they leave the least room."""
        for length in sorted((length for length in self.left if self.left[length]), reverse=True):
            while n := self.left[length]:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    count = -(-n // (self.capacity // length))
                    self._open(self.capacity, self.sequences, count)
                    self.sequences += count
                    continue
                room = self.rooms[at]
                sequence, count = self.runs[room].pop()
                if not self.runs[room]:
                    del self.runs[room], self.rooms[at]
                fits = min(room // length, n)
                filled = min(count, n // fits)
                self._put(length, filled * fits, sequence, fits, self.capacity - room)
                self._open(room, sequence + filled, count - filled)
                self._open(room - fits * length, sequence, filled)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a length and a unique ``_row``.

    Only the number of pieces per length reaches the driver, and the plan that
    goes back grows with ``capacity``, not with the corpus.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        LengthPlan(counts, capacity).places, "_length long, _first long, _n long, _sequence long, _per long, _offset long"
    )
    numbered = running_totals(pieces.withColumn("_one", F.lit(1)), "length", ["_row"], "_one", "_number")
    placed = numbered.join(
        F.broadcast(plan),
        (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_first") + F.col("_n")),
    )
    nth = F.col("_number") - F.col("_first")
    return (
        placed.withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_per")))
        .withColumn("offset", F.col("_offset") + nth % F.col("_per") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is its end token alone. Repeated rows, and null ids,
    are documents of their own.
    """
    pieces = tokenized(documents, tokenizer_file, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    numbered = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    return pack(numbered, capacity).drop("_row")


def training_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """As ``pack_documents``, with the token ids in place of their checksum.

    Ids take 16 bits each, little-endian, as long as the vocabulary fits them, else 32.
    """
    id_type = "<u2" if word_ids(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    pieces = staged(tokenized(documents, tokenizer_file, capacity, id_type).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_row", "length"), capacity).drop("length").withColumnRenamed("_row", "_placed")
    return pieces.join(places, F.col("_row") == F.col("_placed")).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file or default_tokenizer())
