"""Alignments of two tokenizations against byte ranges compared pair by pair."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from carelens.llm import token_alignment

# Made-up texts; some hold the names of special tokens or the mark that stands for a space.
TEXTS = [None, "", " ", "plain words, twice: plain words", "<|endoftext|> <s> </s> <0x41>", "Äpfel naïve 日本語 🙂 é", "a▁b", "tabs\t\tand\r\n\n  spaces  ", "x" * 300, "it's 3,141.59!"]


def spans(parts):
    ends = np.cumsum([0, *map(len, parts)])
    return [*zip(ends[:-1], ends[1:])]


def brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    file_a, file_b = token_alignment.default_tokenizers()
    a, b = Tokenizer.from_file(file_a), sentencepiece.SentencePieceProcessor(model_file=file_b)
    a.encode_special_tokens = True
    table = {chr(token_alignment.BYTE_CHARACTERS.get(i, i)): i for i in range(256)}
    found = []
    for text in texts:
        encoded, ids_b = (a.encode(f" {text}", add_special_tokens=False), b.encode(text)) if text else (None, [])
        ids_a = encoded.ids if text else []
        bytes_a = [bytes(table[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            found.append(([], [], [], [], 0))
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e]
        ends = sorted({e for _, e in spans_a} & {f for _, f in spans_b})
        groups = [([i for i, (_, e) in zip(ids_a, spans_a) if low < e <= high], [j for j, (_, f) in zip(ids_b, spans_b) if low < f <= high]) for low, high in zip([0, *ends], ends)]
        found.append((ids_a, ids_b, [(ids_a[i], ids_b[j]) for i, j in links], groups, sum(len(x) * len(y) for x, y in groups)))
    return found


@pytest.mark.parametrize("frequent", [0, 20, 10_000])
def test_alignments_match_brute_force(documents, frequent):
    want = brute_force(TEXTS)
    counts = Counter(link for w in want for link in w[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = token_alignment.summarize_alignments(documents(TEXTS), *token_alignment.default_tokenizers(), frequent).collect()
    assert len(rows) == len(TEXTS) and sum(bool(w[0]) for w in want) == 7
    for r in rows:
        ids_a, ids_b, links, groups, mates = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_group_links) == (len(ids_a), len(ids_b), len(groups), len(links), mates)
        assert (r.n_best, r.count_sum) == (sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if ids_a else "")


def test_products_in_blocks_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(token_alignment, "PRODUCT_ENTRIES", 7)
    rng = np.random.default_rng(1)
    lengths = [rng.multinomial(60, np.ones(n) / n) + 1 for n in (20, 9)]
    lengths[1][-1] += lengths[0].sum() - lengths[1].sum()
    found, dense = token_alignment.Alignment(*lengths), []
    for runs in lengths:
        dense.append(np.repeat(np.eye(len(runs), dtype=int), runs, axis=1))
    want = dense[0] @ dense[1].T
    got = np.zeros_like(want)
    for i, j, shared in found.overlaps():
        got[i, j] = shared
    assert (got == want).all()
    assert sum(len(i) for i, _, _ in found.groupmates()) == (found.group_a[:, None] == found.group_b[None, :]).sum()


def test_null_repeated_and_large_ids_and_no_documents(documents):
    files = token_alignment.default_tokenizers()
    ids = [None, 2**60 + 1, 2**60 + 1, 7]
    rows = token_alignment.summarize_alignments(documents(["one two"] * 3 + [None], ids=ids), *files).collect()
    assert Counter((r.doc_id, r.n_groups) for r in rows) == Counter({(None, 2): 1, (2**60 + 1, 2): 2, (7, 0): 1})
    assert token_alignment.summarize_alignments(documents([]), *files).count() == 0
