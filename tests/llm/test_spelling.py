"""Spelling groups against every pair of words, on made-up texts."""

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from carelens.llm import spelling


def texts(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices(["er", "ch", "an", "é", "to", "n", "Ü"], k=rng.randint(3, 6))) for _ in range(60)]
    made = []
    for _ in range(60):
        row = []
        for word in rng.choices(words, weights=[1 / (i + 1) for i in range(60)], k=120):
            at = rng.randrange(len(word))
            row.append(rng.choice([word] * 8 + [word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "q" + word[at + 1 :], word.upper()]))
        made.append(" 7,".join(row))
    return [*made, None, "", "12 ab", "kaffee" * 50]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(made):
    counts = Counter()
    for doc_id, text in enumerate(made):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block_words", [3, 2_000])
def test_groups_match_every_pair(documents, block_words):
    want = brute_force(texts())
    found = spelling.group_spellings(documents(texts()).repartition(3), block_words).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert sum(form is not None for _, form, *_ in want) > 50


def test_near_pairs_of_random_words():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abß", k=rng.randint(5, 8))) for _ in range(400)})
    found = {frozenset((words[i], words[j])) for i, j in zip(*spelling.near_pairs(np.array(words, object)))}
    assert found == {frozenset(pair) for pair in itertools.combinations(words, 2) if one_edit(*pair)}


def test_long_chains_end_at_their_last_form(spark):
    forms = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(20)], "word string, form string")
    assert {r.root for r in spelling.follow_forms(forms).collect()} == {"w20"}


def test_null_and_repeated_ids_and_no_documents(documents):
    made = documents(["planets planets"] * 3, ids=[None, 2**60 + 1, 2**60 + 1])
    assert sum(r.n for r in spelling.group_spellings(made).collect()) in (4, 6)
    assert spelling.group_spellings(documents([])).count() == 0
