"""Language identification by cross-parsing.

For each language a suffix automaton accepts every substring of some labelled
text. A document is read as a row of phrases, each the longest stretch that the
language's text contains as well (Ziv and Merhav, 1993). The language in whose
text the document falls into the fewest phrases wins, after weighing a phrase
by the cost of pointing into a text of that length.

Only runs of letters are read. Phrases end with words, so the phrases of a word are counted once per worker
and a document's count is the sum over its words.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.shared import map_documents, read_table

# Fractions, raised digits and Roman numeral signs, which a word character may be as well.
_SIGNS = "".join(sign for sign in map(chr, range(sys.maxunicode + 1)) if sign.isnumeric() and not sign.isalpha() and not sign.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{_SIGNS}]+")
# Runs of letters to learn from; longer ones are read in pieces.
PIECES = re.compile(rf"[^\W\d_{_SIGNS}]{{1,100}}")
UNKNOWN = "und"


class SuffixAutomaton:
    """The smallest automaton that accepts all substrings of ``text``."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, last = [-1], [0], 0
        for char in text:
            new = self._state(self.length[last] + 1, {}, 0)
            at = last
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = new
                at = self.link[at]
            if at >= 0:
                target = self.next[at][char]
                if self.length[target] != self.length[at] + 1:
                    copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
                    self.link[target] = copy
                    while at >= 0 and self.next[at].get(char) == target:
                        self.next[at][char] = copy
                        at = self.link[at]
                    target = copy
                self.link[new] = target
            last = new

    def _state(self, length: int, edges: dict[str, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def phrases(self, text: str) -> int:
        """How many longest matches ``text`` falls into; an unknown character is one."""
        count, state = 0, 0
        for char in text:
            ahead = self.next[state].get(char)
            if ahead is None:
                count += state != 0
                ahead = self.next[0].get(char)
                if ahead is None:
                    count, ahead = count + 1, 0
            state = ahead
        return count + (state != 0)


class PhraseCounts(dict):
    """Phrases per language of each word, as a row number of ``rows``."""

    def __init__(self, samples: tuple[tuple[str, str], ...], limit: int = 500_000):
        super().__init__()
        self.automata, self.limit = [SuffixAutomaton(text) for _, text in samples], limit
        self.rows: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        letters = " ".join(LETTERS.findall(word))
        self.rows.append([automaton.phrases(f" {letters} ") if letters else 0 for automaton in self.automata])
        self[word] = len(self.rows) - 1
        return self[word]

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
            self.rows.clear()


@lru_cache(maxsize=1)
def phrase_counts(samples: tuple[tuple[str, str], ...]) -> PhraseCounts:
    """The worker's own automata and counts, kept from one task to the next."""
    return PhraseCounts(samples)


def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, word) for each different word of each text."""
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            yield pd.DataFrame({"word": sorted(set(PIECES.findall(text.lower())))}, dtype=object).assign(lang=lang)[["lang", "word"]]


def language_samples(labelled: DataFrame, documents_each: int = 60, most_words: int = 6_000) -> tuple[tuple[str, str], ...]:
    """(lang, words) per language, in code point order.

    The words are the distinct ones of up to ``documents_each`` documents of any
    length, chosen by hash. Of more than ``most_words``, those in most of the
    documents are taken, then by hash, which bounds what the driver gathers.
    """
    lettered = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("doc_id", "text").alias("_key"))
    first = Window.partitionBy("lang").orderBy("_key")
    chosen = lettered.select("lang", "_key").withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= documents_each)
    texts = lettered.join(F.broadcast(chosen), ["lang", "_key"], "left_semi").select("lang", "text")
    words = texts.mapInPandas(distinct_words, "lang string, word string").groupBy("lang", "word").agg(F.count("*").alias("n"))
    common = Window.partitionBy("lang").orderBy(F.desc("n"), F.xxhash64("word"), "word")
    found: dict[str, list[str]] = {}
    for row in words.withColumn("_rank", F.row_number().over(common)).where(F.col("_rank") <= most_words).collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return tuple((lang, " ".join(["", *sorted(found[lang]), ""])) for lang in sorted(found))


def identify_languages(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """doc_id, lang_pred and score for every document, from its text alone.

    ``score`` is the share of the second-best language's cost that the best one
    saves, 1 with a single language. Ties go to the first language by name. A
    text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no samples. Repeated rows are judged alike.
    """
    names = [lang for lang, _ in samples]
    costs = np.array([math.log2(len(text) + 1) for _, text in samples])

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = phrase_counts(samples)
        for batch in batches:
            counts.trim()
            found = [[*map(counts.__getitem__, text.lower().split())] if text and names and LETTERS.search(text) else None for text in batch["text"]]
            table = np.array(counts.rows, np.int64).reshape(-1, len(names))
            langs, scores = [], []
            for rows in found:
                if rows is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                bits = table[rows].sum(axis=0) * costs
                best = int(bits.argmin())
                second = max(np.delete(bits, best).min(initial=math.inf), 1e-9)
                langs.append(names[best])
                scores.append(1.0 - bits[best] / second)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": langs, "score": scores})

    return map_documents(documents, ["text", "held_out"], judged, "held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Name the language of every document, learning from two thirds of them."""
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    parted = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(parted, language_samples(parted.where(~F.col("held_out"))))
