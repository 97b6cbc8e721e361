"""Every operator against a brute-force version, an exact round trip or known answers, on made-up texts."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelens.llm import chat, cross_parsing, exact_dedup, lattice_lm, mixing, near_dedup, packing, repetition, sharding

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "ve", "dor", "an", "pi", "ras"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


ODD = [None, "", " \n\t", "one", "É. ña! <|endoftext|> x", prose(1, 5_000), prose(2, 60), prose(2, 60), "a\u00a0b \ud7ff"]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_conversations_survive_formatting(spark):
    tricky = [r"\### Assistant: </turn> ok", "<turn>user\nhi</turn>", "a\\c \\b\\\\o", "</turn", "plain", "", None, "\\l\n"]
    turns = [(c, t, role, text) for c in range(3) for t, (role, text) in enumerate(itertools.product(["user", "assistant", None, "a\nb\\l"], tricky))]
    random.Random(3).shuffle(turns)
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    digests = rows(chat.conversation_digests(made), "conv_id")
    for row in made.collect():
        want = [(r or "", x or "") for c, _, r, x in sorted(turns, key=lambda t: t[:2]) if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == want
        loss = "".join(x for r, x in want if r == "assistant")
        assert digests[row.conv_id].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.formatted.count(chat.CLOSE) == len(want)
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_swap_or_not_is_one_to_one(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 97):
        moved = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in moved) == list(range(n))


def test_mix_meets_its_targets(documents):
    sources = ["b", "a", None, "c"]
    texts = [prose(i, 400 if i % 4 else 4_000) for i in range(40)] + [None, ""]
    docs = documents(texts, sources=[sources[i % 4] for i in range(42)])
    found = mixing.mix_report(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        source = sources[r.doc_id % 4]
        assert r["size"] == len(WORDS.findall(texts[r.doc_id] or "")) and r.taken <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    # a: 2 x size at most, so b and the others share the rest by weight.
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] and abs(taken[s] - targets[s]) <= 256 for s in sizes)
    assert sorted(found) == sorted(mixing.mix_report(docs).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    per_doc = Counter()
    for r in mixed.collect():
        per_doc[r.doc_id] += len(WORDS.findall(r.text))
    assert per_doc == Counter({r.doc_id: r.taken for r in found if r.taken})
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_mix_follows_from_the_documents_alone(documents):
    ids = [None, None, *range(2**60 + 1, 2**60 + 27), 5, 5]
    docs = documents([prose(i % 28, 300 + 90 * (i % 5)) for i in range(30)], sources=["b", "a", None] * 10, ids=ids)
    found = [sorted(mixing.mix_report(docs.orderBy("text").repartition(n)).collect(), key=str) for n in (1, 3, 7)]
    assert found[0] == found[1] == found[2] and {r.doc_id for r in found[0]} == set(ids)


def test_shards_hold_the_words_that_the_report_counts(documents, monkeypatch):
    texts = [prose(i, 700) for i in range(24)]
    docs = documents(texts, sources=["b", "a", "c"] * 8).selectExpr("*", "'x' AS _parts", "'y' AS _doc")
    monkeypatch.setattr(mixing.Mix.__init__, "__defaults__", (128, 50, 17))
    taken, found, shards = Counter(), Counter(), defaultdict(list)
    for r in mixing.mix_report(docs).collect():
        taken["bac"[r.doc_id % 3]] += r.taken
    for r in mixing.mixed_blocks(docs).collect():
        found[r.source] += len(r.text.split())
        shards[r.shard].append((r.slot, r.source))
    assert found == taken and len(shards) == 4
    assert all([slot for slot, _ in sorted(slots)] == [*range(len(slots))] for slots in shards.values())
    assert len({tuple(sorted(Counter(source for _, source in slots).items())) for slots in shards.values()}) > 1
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_jump_hash_only_moves_keys_to_the_new_shard(documents):
    keys = np.arange(20_000)
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[before != after]) == {24} and 0.03 < (before != after).mean() < 0.05
    assert np.bincount(before).min() > 700
    found = sharding.assign_shards(documents(ODD), 3).collect()
    assert all(r["size"] == len((ODD[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((ODD[r.doc_id] or "").encode()) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_exact_copies_match_a_window_per_text(documents):
    import duckdb

    docs = documents([*ODD, *ODD]).repartition(5)
    got = [tuple(r) for r in exact_dedup.mark_copies(docs).collect()]
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    assert sorted(got) == sorted(con.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())


def test_repeated_words_match_brute_force(documents):
    texts = [*ODD, " ".join(["x y z"] * 30), prose(4, 30) + "\n" + prose(5, 40) + "\n" + prose(4, 30), "a b\na b\n \n \na b"]
    for i, row in rows(repetition.repetition_rules(documents(texts))).items():
        words = WORDS.findall(texts[i] or "")
        seen = defaultdict(list)
        for k in range(len(words) - 7):
            seen[tuple(words[k : k + 8])].append(k)
        inside = {k + j for places in seen.values() if len(places) > 1 for k in places for j in range(8)}
        lines = [line for line in (texts[i] or "").split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside),
        )
        assert row.kept == (len(words) in (60, 5_000))


def test_lattice_sums_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.05, "ab": 0.3, "▁a": 0.15, "ba": 0.1} | {f"<0x{b:02X}>": 1e-4 for b in range(256)}
    lattice = lattice_lm.Lattice({p: float(np.log(w)) for p, w in pieces.items()})

    def total(text):
        return 1.0 if not text else sum(w * total(text[len(p) :]) for p, w in pieces.items() if text.startswith(p))

    assert np.exp(lattice.log_probability("abba")) == pytest.approx(total("▁abba"))
    assert np.exp(lattice.log_probability("aé")) == pytest.approx(total("▁a") * 1e-8)


@pytest.mark.parametrize("frequent", [0, 3, 10_000])
def test_scores_don_t_depend_on_what_is_broadcast(documents, frequent):
    texts = [*ODD, *(prose(i, 80) for i in range(30))]
    found = lattice_lm.score_texts(documents(texts), lattice_lm.default_model(), frequent).collect()
    split = {i: [w.lower() for w in WORDS.findall(t or "")] + [""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in split.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        ws = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws))
        assert r.score < 0


def other_language(seed, n):
    return prose(seed, n).translate(str.maketrans("aeiouklmnrst", "uoaeizbgwfhj"))


def test_near_duplicates_match_all_pairs(documents):
    base = [prose(i, 80) for i in range(12)]
    texts = [*ODD, *base]
    for i, text in enumerate(base):
        words = text.split()
        texts += [" ".join(words[:-k] + ["new"]) for k in (1, 5, 30)] + [text.upper()]
    found = rows(near_dedup.near_duplicates(documents(texts)))
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().encode().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_similar_texts_behind_outsiders_with_smaller_ids_are_linked(documents):
    # With these seeds, every bucket that the two similar texts share also holds an outsider.
    passage = prose(16, 110)
    outsiders = [f"{passage} {prose(i, 20)}" for i in range(1602, 1608)]
    alike = [f"{passage} {prose(1620, 4)} {prose(i, 16)}" for i in (1621, 1622)]
    found = rows(near_dedup.near_duplicates(documents(outsiders + alike)))
    assert [found[i].component_id for i in range(8)] == [0, 1, 2, 3, 4, 5, 6, 6]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "low long, high long")
    assert {r.component for r in near_dedup.components(edges).collect()} == {1, 50}


def test_phrases_are_longest_matches():
    text = prose(7, 40)
    automaton = cross_parsing.SuffixAutomaton(text)
    for seed in range(20):
        probe, at, want = prose(seed, 6) + "q!", 0, 0
        while at < len(probe):
            n = 1
            while at + n < len(probe) and probe[at : at + n + 1] in text:
                n += 1
            at, want = at + n, want + 1
        assert automaton.phrases(probe) == want


def test_languages_are_told_apart_on_held_out_documents(spark, data_dir):
    found = cross_parsing.document_languages(spark, f"{data_dir}/sf0.001")
    truth = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    judged = found.where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.9 * len(judged)


def test_languages_with_only_long_documents_are_learned(documents):
    texts = [*(prose(i, 100) for i in range(6)), *(other_language(i, 2_000) for i in range(6, 12))]
    labelled = documents(texts, langs=["en"] * 6 + ["xx"] * 6).selectExpr("*", "false AS held_out")
    found = rows(cross_parsing.identify_languages(labelled, cross_parsing.language_samples(labelled)))
    assert [found[i].lang_pred for i in range(12)] == ["en"] * 6 + ["xx"] * 6
    assert all(len(words.split()) == 50 for _, words in cross_parsing.language_samples(labelled, most_words=50))


def test_texts_without_letters_have_no_language(documents):
    texts = [None, "", "12 !! \u00bd \u00b2 \u2163", "kalo miter"]
    found = rows(cross_parsing.identify_languages(documents(texts).selectExpr("*", "true AS held_out"), (("en", " kalo miter "), ("fr", " zut "))))
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]


def test_pieces_hold_the_tokenizer_s_ids(documents):
    from tokenizers import Tokenizer

    file = packing.default_tokenizer()
    tokenizer, found = Tokenizer.from_file(file), defaultdict(list)
    texts = [*ODD, "<|ENDOFTEXT|> It's 12,5% \u00c9T\u00c9, e\u0301 \u0130 ... a.b,,c ?! \u03a3\u03a3"]
    for r in packing.training_sequences(documents(texts), file, capacity=64).orderBy("doc_id", "piece").collect():
        assert r.start == len(found[r.doc_id]) and r.length <= 64
        found[r.doc_id] += np.frombuffer(r.ids, "<u2").tolist()
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", range(6))
def test_length_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {n: rng.randint(0, 60) for n in rng.sample(range(1, 101), 50)}
    plan = packing.LengthPlan(counts, 100)
    given, filled = Counter(), defaultdict(list)
    for length, first, n, sequence, per, offset in plan.places:
        assert first == given[length]
        given[length] += n
        for i in range(n):
            filled[sequence + i // per].append((offset + i % per * length, length))
    assert given == Counter({k: v for k, v in counts.items() if v})
    for parts in filled.values():
        ends = list(itertools.accumulate((n for _, n in sorted(parts)), initial=0))
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
        assert sum(3 * n > 100 for _, n in parts) <= 2
    assert plan.sequences == len(filled)
