"""Fingerprint groups against all pairs, on made-up texts."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from carelens.llm import covering_hashes

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ve") for b in ("dor", "an", "pi", "ras", "E", "ü")]


def texts(seed=5):
    rng = random.Random(seed)
    made = [None, "", " \n", "one", "one two", "ONE two", "a b c d", "a b c d a b c d"]
    for _ in range(12):
        words = rng.choices(WORDS, k=rng.choice([40, 300]))
        made.append(" ".join(words))
        for n in range(12):
            # Each variant changes one more word of the last.
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            made.append(" ".join(words) if n % 3 else " ".join(words).upper())
    return made


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_size", [0, 3, 20_000])
def test_groups_match_all_pairs(documents, bucket_size):
    made = texts()
    codes = [*map(slow_fingerprint, made)]
    group = [*range(len(made))]
    for a, b in itertools.combinations(range(len(made)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in covering_hashes.group_fingerprints(documents(made), bucket_size).collect()}
    assert found == {i: (f"{codes[i]:016x}", group[i]) for i in range(len(made))}
    assert 20 < len(set(group)) < len(made) - 40


def test_fingerprints_hash_as_spark_does(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([("ka lo mi ter",)], "text string").select(F.xxhash64("text").alias("h")).first()
    assert covering_hashes.fingerprint("KA  lo mi ter") == row.h


def test_every_pair_within_the_radius_shares_a_table():
    for n in range(5):
        for _ in range(2_000):
            bits = sum(1 << i for i in random.Random(n + _).sample(range(64), n))
            assert any(mask & bits == 0 for mask in covering_hashes.MASKS)
    assert all(20 < (mask & (1 << 64) - 1).bit_count() < 40 for mask in covering_hashes.MASKS)


def test_links_are_followed_inside_a_bucket():
    chain = np.array([0, 0b1111, 0b11111111, 1 << 63 | 0xFFF00000, 7 << 40], np.uint64).view(np.int64)
    assert [sorted(g) for g in covering_hashes.linked_groups(chain)] == [sorted(chain[[0, 1, 2, 4]])]


def test_null_repeated_and_large_ids_and_no_documents(documents):
    made = documents(["a b c d e"] * 4, ids=[None, 2**60 + 3, 2**60 + 1, 2**60 + 1])
    found = sorted((r.doc_id or 0, r.component_id) for r in covering_hashes.group_fingerprints(made).collect())
    assert found == [(0, None), (2**60 + 1, 2**60 + 1), (2**60 + 1, 2**60 + 1), (2**60 + 3, 2**60 + 1)]
    assert covering_hashes.group_fingerprints(documents([])).count() == 0
