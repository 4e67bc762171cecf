"""Similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from tavola.llm.jaccard import part_keys, shingles, similar_documents, similar_groups

SCHEMA = "doc_id long, text string, row long, node long, pot int, label string"


def plain_set(text):
    words = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "")
    words = words.translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def groups(sets, percent=85):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(sets))]


def corpus(rng):
    """Families of texts that drift apart word by word, with a passage that many share."""
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [None, "", " \t", "one", "ONE", "one two three", "one two three four", "é É", "\x00 a"]
    for family in range(14):
        words = [f"w{family}x{rng.randint(0, 400)}" for _ in range(rng.choice((8, 15, 60, 250)))]
        for _ in range(14):
            texts.append(" ".join(words) + (f"\n{passage}" if rng.random() < 0.3 else ""))
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    return texts + texts[20:30] + [texts[20] + " " + texts[40]]


@pytest.mark.parametrize("block_shingles", [1_000_000, 700])
def test_groups_equal_those_of_all_pairs(spark, block_shingles):
    texts = corpus(random.Random(4))
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    rows = sorted(zip(ids, texts))
    got = similar_documents(spark.createDataFrame([(*r, 1, 2, 3, "x") for r in rows], SCHEMA), block_shingles=block_shingles)
    sets = [plain_set(t) for _, t in rows]
    want = groups(sets)
    assert 30 < len(set(want)) < 150
    assert sorted(map(tuple, got.collect())) == [(i, len(s), w) for (i, _), s, w in zip(rows, sets, want)]


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text), (7, text), (7, "other words"), (None, text + " more"), (None, None), (None, "alone")]
    got = similar_documents(spark.createDataFrame([(*r, 1, 2, 3, "x") for r in rows], SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(7, 47, 7), (7, 47, 7), (7, 1, 7), (None, 48, 7), (None, 0, None), (None, 1, None)]))
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("percent", [60, 85, 97])
def test_similar_sets_share_a_part_and_tries_find_all_links(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in (1, 2, 5, 6, 7, 12, 40, 300):
        base = rng.integers(0, 2**63, size, np.uint64)
        for _ in range(25):
            kept = base[rng.random(size) > rng.choice((0, 0.04, 0.1, 0.2))]
            sets.append(np.unique(np.concatenate([kept, rng.integers(0, 2**63, rng.integers(0, 1 + size // 8), np.uint64)])))
    sets = [s for s in sets if len(s)]
    plain = [set(s.tolist()) for s in sets]
    keys = [set(part_keys(s, percent).tolist()) for s in sets]
    for i, a in enumerate(plain):
        for j in range(i):
            if a != plain[j] and 100 * len(a & plain[j]) >= percent * len(a | plain[j]):
                assert keys[i] & keys[j]
    labels = [i % 60 if i < 90 else i for i in range(len(sets))]
    root = {x: x for x in labels}
    for a, b in similar_groups(sets, labels, percent):
        root = {x: min(root[a], root[b]) if r in (root[a], root[b]) else r for x, r in root.items()}
    together = [(i, j) for i, g in enumerate(groups(plain, percent)) for j in [g] if i != j]
    want = {x: x for x in labels}
    for i, j in together:
        a, b = want[labels[i]], want[labels[j]]
        want = {x: min(a, b) if r in (a, b) else r for x, r in want.items()}
    assert root == want


def test_shingles_of_few_words_differ_from_longer_ones():
    assert len(shingles("a b c d e a b c d e")) == 5
    assert len(set(shingles("a b c").tolist()) & set(shingles("a b c d").tolist())) == 0
