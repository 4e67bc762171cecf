"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tavola.llm.collocations import MAX_WORDS, CountAutomaton, Shard, _renumbered, collocations

SCHEMA = "doc_id long, lang string, text string, phrase string, size int, f int, a int, part int"


def expected(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if " " in p and a >= least}
        own = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= 80 * a for other, b in frequent.items()):
                continue
            words = phrase.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            own.append((-score, -a, phrase.encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1)]
    return sorted(rows)


def corpus():
    rng = random.Random(2)
    words = ["The", "the", "of", "New", "York", "é", "Étude", "a-b", "x y", "\x00", "z" * 500, "ok"]
    docs = [(None, None), ("en", None), ("en", ""), ("de", " \t\n"), (None, "New York. " * 50), ("", "of the. " * 9), ("en", "the " * 200)]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "?"]) for _ in range(rng.randint(1, 60)))
        docs.append((rng.choice(["en", "en", "de", None]), text + "in New York City" * rng.randint(0, 1)))
    return docs


def test_collocations_equal_plain_counting_for_any_ranges(spark):
    docs = corpus()
    rows = spark.createDataFrame([(i % 9, lang, text, "p", 1, 1, 1, 1) for i, (lang, text) in enumerate(docs)], SCHEMA).repartition(5)
    for range_bytes, least, top in ((1 << 20, 5, 2000), (1500, 5, 2000), (1500, 8, 7)):
        got = sorted(map(tuple, collocations(rows, least, top, range_bytes).collect()))
        want = expected(docs, least, top)
        assert len(want) > 20
        assert got == want, range_bytes


def test_no_texts_no_phrases(spark):
    rows = spark.createDataFrame([(1, None, None, "p", 1, 1, 1, 1)], SCHEMA)
    assert collocations(rows).count() == 0
    assert collocations(rows.limit(0)).count() == 0


def test_pieces_of_an_automaton_unite_to_the_whole():
    shard = Shard()
    for _, text in corpus():
        shard.add(text or "")
    whole = shard.automaton()
    limits = sorted({(b"a-b",), (b"new", b"york"), (b"new", b"york", b"b"), (b"of", b"zebra"), (b"the", b"the", b"the", b"the"), (b"~",)})
    pieces = [CountAutomaton.unpack(p.pack()) for _, p in whole.cut(limits)]
    assert len(pieces) > 4
    united = CountAutomaton.union(pieces[::-1])
    assert united.words == whole.words
    assert (united.paths == whole.paths).all() and (united.weights == whole.weights).all()
    ends = [tuple(p.words[k - 1] for k in p.paths[-1] if k) for p in pieces]
    starts = [tuple(p.words[k - 1] for k in p.paths[0] if k) for p in pieces]
    assert all(a < b for a, b in zip(ends, starts[1:]))


def test_paths_are_counted_alike_for_few_and_many_words():
    rng = np.random.default_rng(4)
    for n_words in (3, 65_535, 65_536):
        words = [b"%06d" % i for i in range(n_words)]
        paths = rng.choice([0, 1, 2, n_words], (4000, MAX_WORDS)).astype(np.uint32)
        built = CountAutomaton.build(words, paths)
        assert list(zip(map(tuple, built.paths.tolist()), built.weights.tolist())) == sorted(Counter(map(tuple, paths.tolist())).items())
        twice = CountAutomaton.union([built, built])
        assert (twice.paths == built.paths).all() and (twice.weights == 2 * built.weights).all()
        used, numbers = _renumbered(paths, n_words)
        assert used == sorted({1, 2, n_words}) and (np.array([0, *used])[numbers] == paths).all()
