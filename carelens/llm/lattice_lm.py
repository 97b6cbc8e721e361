"""Text likelihood under a subword lattice.

The pieces of an existing subword vocabulary get unigram weights from the
training documents. A word's probability is the sum over all its segmentations
into pieces, computed by a forward recursion in log space; a text's is the
product over its words and one end token. Characters without a piece are
spelled in the vocabulary's byte pieces.

The number of distinct words grows with the corpus, so word scores live in a
table. Its frequent words, at most ``FREQUENT_WORDS``, are sent to every task;
the others are joined by word. They are rare by construction, so no key of that
join is hot and few tokens are shuffled.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import map_documents, read_table, staged

# Most words whose scores are broadcast; about 20 MB.
FREQUENT_WORDS = 200_000
# The end token's key in the word table; no word is empty.
END = ""
WORD_MARK = "▁"


def lowered_words(text: str | None) -> list[str]:
    """Words with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass").translate(_SPACES).split(" ") if text else []


_SPACES = {code: " " for code in range(9, 14)}


def is_held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by the checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


class Lattice:
    """Forward recursion over all segmentations of a word into weighted pieces."""

    def __init__(self, log_weights: dict[str, float]):
        self.pieces = {piece: w for piece, w in log_weights.items() if not _is_byte(piece)}
        self.bytes = [log_weights[f"<0x{b:02X}>"] for b in range(256)]
        self.longest = max(map(len, self.pieces), default=1)

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all segmentations."""
        text, weights, longest = WORD_MARK + word, self.pieces, self.longest
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                reached[start] + weights[text[start:end]] for start in range(max(0, end - longest), end) if text[start:end] in weights
            ]
            if text[end - 1] not in weights:
                ways.append(reached[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode("utf-8", "surrogatepass")))
            best = max(ways)
            reached.append(best if len(ways) == 1 else best + math.log(sum(math.exp(w - best) for w in ways)))
        return reached[-1]


def _is_byte(piece: str) -> bool:
    return len(piece) == 6 and piece.startswith("<0x")


def count_words(documents: DataFrame) -> DataFrame:
    """The word table: word, trained (uses in training documents), used (uses in all)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            used, trained = Counter(), Counter()
            for text, held_out in zip(batch["text"], batch["held_out"], strict=True):
                found = [*filter(None, lowered_words(text)), END]
                used.update(found)
                if not held_out:
                    trained.update(found)
            yield pd.DataFrame({"word": list(used), "trained": [trained[w] for w in used], "used": list(used.values())})

    parts = documents.mapInPandas(counted, "word string, trained long, used long")
    return parts.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))


def piece_weights(word_table: DataFrame, model_file: str) -> dict[str, float]:
    """Log weights of the vocabulary's pieces, from their counts in the training words.

    Half a count is added to every piece. The vocabulary bounds what reaches
    the driver.
    """
    import sentencepiece

    with open(model_file, "rb") as file:
        model = file.read()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        counts = np.zeros(vocabulary.get_piece_size(), np.int64)
        for batch in batches:
            found = vocabulary.encode(batch["word"].tolist(), num_threads=1)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for word in found for i in word), np.int64, int(lengths.sum()))
            np.add.at(counts, ids, np.repeat(batch["trained"].to_numpy(), lengths))
        yield pd.DataFrame({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    learned = word_table.where((F.col("trained") > 0) & (F.col("word") != END)).select("word", "trained")
    counts = learned.mapInPandas(counted, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    weights = np.full(vocabulary.get_piece_size(), 0.5)
    weights[counts["id"].to_numpy(dtype=np.int64)] += counts["n"].to_numpy(dtype=np.float64)
    ends = word_table.where(F.col("word") == END).agg(F.sum("trained")).first()[0] or 0
    logs = np.log(weights / (weights.sum() + ends + 0.5))
    pieces = {vocabulary.id_to_piece(i): float(logs[i]) for i in range(len(logs)) if not vocabulary.is_control(i) and not vocabulary.is_unknown(i)}
    return pieces | {END: math.log((ends + 0.5) / (weights.sum() + ends + 0.5))}


def score_texts(documents: DataFrame, model_file: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the base-10 logarithm of the text's probability under the
    lattice, ``base_score`` that under smoothed word counts; ``n_known`` tokens
    occur in the training documents. A null or empty text is one end token. A
    null doc_id belongs to the training documents; repeated rows are scored,
    and learned from, one by one.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    table = staged(count_words(texts), "words")
    weights = piece_weights(table, model_file)
    end_weight = weights.pop(END)
    known = F.col("trained") > 0
    total, distinct = table.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(known)).first()

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(weights)
        for batch in batches:
            logs = [end_weight if word == END else lattice.log_probability(word) for word in batch["word"]]
            base = np.log10((batch["trained"] + 0.1) / (total + 0.1 * (distinct + 1)))
            yield pd.DataFrame(
                {"word": batch["word"], "used": batch["used"], "known": batch["trained"] > 0, "base": base, "lattice": np.array(logs) / math.log(10)}
            )

    scores = staged(table.mapInPandas(scored, "word string, used long, known boolean, base double, lattice double"), "word-scores")

    # The smallest use count, on a scale of eighths of powers of two, that leaves
    # at most ``frequent_words`` words.
    level = F.floor(F.log2("used") * 8)
    levels = scores.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held = np.cumsum([row["count"] for row in levels])
    cut = int(np.searchsorted(held, frequent_words, side="right"))
    lowest = levels[cut - 1]["level"] if cut else 1 << 20
    common = scores.where(level >= lowest).toPandas()
    model = spark.sparkContext.broadcast(
        (common["word"].tolist(), common[["known", "base", "lattice"]].to_numpy(dtype=np.float64))
    )

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, values = model.value
        place = {word: i for i, word in enumerate(names)}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = [*filter(None, lowered_words(text)), END]
                ids = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                sums = values[ids[ids >= 0]].sum(axis=0)
                rows.append((len(found), *sums, [found[i] for i in np.flatnonzero(ids < 0)]))
            out = pd.DataFrame(rows, columns=["n_tokens", "known", "base", "lattice", "rare"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    schema = "held_out boolean, n_tokens long, known double, base double, lattice double, rare array<string>"
    partial = staged(map_documents(texts, ["text", "held_out"], summed, schema).withColumn("_row", F.monotonically_increasing_id()), "partial-scores")
    rest = (
        partial.select("_row", F.explode("rare").alias("word"))
        .join(scores.where(level < lowest), "word")
        .groupBy(F.col("_row").alias("_rest_row"))
        .agg(F.count_if("known").alias("rest_known"), F.sum("base").alias("rest_base"), F.sum("lattice").alias("rest_lattice"))
    )
    both = {name: F.col(name) + F.coalesce(F.col(f"rest_{name}"), F.lit(0)) for name in ("known", "base", "lattice")}
    return partial.join(rest, F.col("_row") == F.col("_rest_row"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round(both["known"]).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        both["base"].alias("base_score"),
        both["lattice"].alias("score"),
    )


def document_scores(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Score all documents with the pieces of ``model_file`` (default: below TOKENIZER_DIR)."""
    return score_texts(read_table(spark, root, "documents"), model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
