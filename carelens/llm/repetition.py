"""Quality rules on repetition within a text.

For several lengths n, every window of n words gets a rolling hash. Words in
windows that occur twice or more count as repeated, and the share of characters
in them is held against a limit for that n, as is the share in repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.shared import WordCodes, map_documents, read_table, window_codes, words

SYMBOLS = "#*$%&|<>"
# Largest share of characters in repeated windows of n words, and in repeated
# lines (Rae et al., 2021).
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_share double, dup_window_share array<double>"
)


def repeated(codes: np.ndarray, length: int, first_too: bool) -> np.ndarray:
    """Which words lie in a window of ``length`` words that occurs more than once.

    Without ``first_too``, a window's first occurrence doesn't count.
    """
    inside = np.zeros(len(codes) + 1, np.int64)
    windows = window_codes(codes, length)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        again = order[1:][same]
        if first_too:
            again = np.union1d(again, order[:-1][same])
        inside[again] += 1
        inside[again + length] -= 1
    return np.cumsum(inside[:-1]) > 0


def measure(text: str | None, coder: WordCodes) -> tuple:
    """The columns of ``SCHEMA`` after doc_id for one text."""
    text = text or ""
    found = words(text)
    codes = coder.of(found)
    chars = np.fromiter((len(w) if w.isascii() else len(w.decode("utf-8", "surrogatepass")) for w in found), np.int64, len(found))
    total = int(chars.sum())
    lines = [line for line in text.split("\n") if words(line)]
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in lines:
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, line.split()))
        seen.add(line)
    n_repeat = int(repeated(codes, 8, first_too=True).sum())
    failed = len(found) < 20 or 100 * n_repeat > 30 * len(found)
    shares = [float(chars[repeated(codes, n, first_too=False)].sum() / total) if total else 0.0 for n in WINDOW_LIMITS]
    line_share = dup_chars / total if total else 0.0
    repetitive = line_share > LINE_LIMIT or any(s > limit for s, limit in zip(shares, WINDOW_LIMITS.values(), strict=True))
    return len(found), total, sum(map(text.count, SYMBOLS)), dup_lines, n_repeat, failed, not (failed or repetitive), line_share, shares


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    coder = WordCodes()
    names = ["doc_id"] + [column.split()[0] for column in SCHEMA.split(", ")]
    for batch in batches:
        rows = [(doc_id, *measure(text, coder)) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)]
        yield pd.DataFrame(rows, columns=names)


def repetition_rules(documents: DataFrame) -> DataFrame:
    """One row per document with its repetition measures and verdict.

    A null or empty text has no words and is not kept; repeated rows are
    measured alike. Texts are never cut: a long one only makes its batch larger.
    """
    return map_documents(documents, ["text"], _measured, SCHEMA)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by how much they repeat themselves."""
    return repetition_rules(read_table(spark, root, "documents"))
