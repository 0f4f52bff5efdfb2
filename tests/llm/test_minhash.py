"""Near duplicates by word pairs against a comparison of all sets, on made-up texts."""

import os
import random

import numpy as np
import pytest

from checkup_analytics.llm import minhash

rng = random.Random(11)
COMMON = [f"w{i}" for i in range(60)]


def changed(text, share):
    words = text.split()
    for i in range(len(words)):
        if rng.random() < share:
            words[i] = rng.choice(COMMON) + rng.choice("xyz")
    return " ".join(words)


def plain_groups(rows):
    sets = {}
    for i, (_, text) in enumerate(rows):
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted(((d, len(sets[i]), min((x for x in groups[root(i)] if x is not None), default=None)) for i, (d, _) in enumerate(rows)), key=str)


def found(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, minhash.near_duplicate_groups(table).collect()), key=str)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = [None, "", " \n", "One", "one", "one two", "One  two", "é \U0001F600 x"]
    # Texts of every size, with copies at all distances around the threshold.
    for n in [*range(3, 14), 20, 35, 60, 90, 130, 260, 420, 900]:
        base = " ".join(rng.choices(COMMON, k=n))
        texts += [base, base + " tail", *(changed(base, rng.uniform(0, 0.12)) for _ in range(6))]
    # A large group of near copies, and texts that share a passage with them only.
    base = " ".join(rng.choices(COMMON, k=150))
    texts += [changed(base, rng.uniform(0.01, 0.09)) for _ in range(80)]
    texts += [" ".join(rng.choices(COMMON, k=60)) + " " + base[:300] for _ in range(30)]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, "a row that repeats an id"), (0, texts[0]), (None, "no id at all")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS digest").repartition(3)
    assert sorted(map(tuple, minhash.near_duplicate_groups(table).collect()), key=str) == plain_groups(rows)


def test_texts_just_below_the_threshold_make_no_pairs(spark, monkeypatch):
    # One base with every seventeenth word replaced: pairs share 61 or 78 % of their word pairs.
    base = rng.choices(COMMON, k=150)
    texts = []
    for i in range(400):
        words = list(base)
        for place in range(i % 7, 150, 17):
            words[place] = f"own{i}x{place}"
        texts.append(" ".join(words))
    stored, store = {}, minhash._stored

    def counted(rows, name):
        table = store(rows, name)
        stored[name] = max(stored.get(name, 0), table.count())
        return table

    monkeypatch.setattr(minhash, "_stored", counted)
    rows = list(enumerate(texts))
    assert found(spark, rows) == plain_groups(rows)
    assert max(stored.values()) < 50 * len(rows), stored


def test_blocks_link_groups_whatever_their_size(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SIZE", 3_000)
    base = " ".join(rng.choices(COMMON, k=150))
    rows = list(enumerate(changed(base, rng.uniform(0.01, 0.09)) for _ in range(120)))
    assert found(spark, rows) == plain_groups(rows)


def test_similar_sets_share_a_list():
    values = np.random.default_rng(5)
    for n in (4, 5, 8, 10, 16, 30, 40, 70, 110, 128, 200, 300, 1000, 5000):
        missed = 0
        for _ in range(200):
            union = np.unique(values.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
            cut = values.permutation(n)[:n // 5]
            a, b = np.delete(union, cut[::2]), np.delete(union, cut[1::2])
            missed += not np.isin(minhash.list_names(a), minhash.list_names(b)).any()
            missed += np.bitwise_count(minhash.mark(a) ^ minhash.mark(b)).sum() > minhash.MAX_MARK_BITS
        assert missed == 0, n


def test_an_empty_table_gives_no_rows(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", [None, "", " \t"])
def test_texts_without_words_have_no_shingles(text):
    assert len(minhash.shingle_hashes(text)) == 0 and len(minhash.list_names(minhash.shingle_hashes(text))) == 0


def test_texts_without_near_copies_are_stored_in_little_room(spark, monkeypatch):
    texts = [" ".join(f"{rng.choice(COMMON)}{rng.randrange(40)}" for _ in range(400)) for _ in range(300)]
    stored, store = [], minhash._stored

    def weighed(rows, name):
        table = store(rows, name)
        stored.extend(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
        return table

    monkeypatch.setattr(minhash, "_stored", weighed)
    rows = list(enumerate(texts + [texts[0] + " tail"]))
    assert found(spark, rows) == plain_groups(rows)
    assert sum(stored) < 0.6 * sum(map(len, texts)), stored
