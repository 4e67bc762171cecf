"""Language, benchmark overlap and mixing against held-out rows and plain rules."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tavola.llm import language
from tavola.llm.decontaminate import Automaton, benchmark_overlap, without_spans, words_of
from tavola.llm.mixing import mix


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_language_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language.language_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(got) > 150
    assert sum(r.lang == r.lang_pred for r in got) > 0.97 * len(got)


def test_language_without_letters_or_labels(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !?", "en"), (4, "the cat", "en"), (5, "die Katze", "de"), (6, "½ ² ①②", None)],
                                 "doc_id long, text string, lang string")
    model = language.train(rows)
    got = {r[0]: r[1] for r in rows.select("doc_id", language.identify(F.col("text"), model)["lang"]).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "und"}
    none = language.train(rows.where("false"))
    assert {r[0] for r in rows.select(language.identify(F.col("text"), none)["lang"]).collect()} == {"und"}


def plain_overlap(words, items, window=13):
    hit, found = set(), set()
    for key, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(key)
    return hit, found


@pytest.mark.parametrize("least", [1, 2, 9, 13])
def test_automaton_finds_the_windows_that_a_plain_search_finds(least):
    rng = random.Random(least)
    for _ in range(60):
        vocabulary = [b"a", b"b", b"c"][: rng.choice((2, 3))]
        items = [(k, rng.choices(vocabulary, k=rng.randint(least, 22))) for k in range(5)] + [(9, [])]
        words = []
        while len(words) < 90:
            item = rng.choice(items)[1]
            words += item[rng.randint(0, 3):][: rng.randint(1, 22)] + rng.choices([*vocabulary, b"x"], k=rng.randint(0, 2))
        spans, found = Automaton.of(items).matches(words)
        hit, want = plain_overlap(words, items)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert found == want


def test_overlap_columns_and_removal(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage), (2, "Short item"), (None, "nameless one"), (4, None), (10, passage.upper())],
                                  "item_id long, text string")
    rows = [(1, f"Before, {passage}; after."), (2, None), (3, "a short--ITEM here"), (4, "nameless one"), (5, "short"),
            (6, "clean words " * 400 + "short item")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (500_000, 20):
        monkeypatch.setattr("tavola.llm.decontaminate.AUTOMATON_WORDS", size)
        found = docs.select("doc_id", "text", benchmark_overlap(F.col("text"), items).alias("o"))
        got = {r[0]: tuple(r)[1:] for r in found.select("doc_id", "o.n_words", "o.n_hit", "o.items", "o.contaminated").collect()}
        assert got == {1: (22, 20, ["1", "10"], True), 2: (0, 0, [], False), 3: (4, 2, ["2"], True), 4: (2, 2, [], True),
                       5: (1, 0, [], False), 6: (802, 2, ["2"], False)}
    left = {r[0]: r[1] for r in found.select("doc_id", without_spans(F.col("text"), F.col("o.spans"))).collect()}
    assert left[1] == "Before, ; after." and left[2] is None and left[3] == "a  here" and left[5] == "short"
    assert words_of("Ünder_score 3.5") == ["Ünder".encode(), b"score", b"3", b"5"]


def shares(sizes, total=1.5, weights=(3, 1, 2), cap=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), total * sum(sizes.values()), set(order)
    while left > 1e-6 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("slice_rows", [50_000, 7])
def test_mix_meets_the_targets(spark, monkeypatch, slice_rows):
    monkeypatch.setattr("tavola.llm.mixing.SLICE_ROWS", slice_rows)
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "B", "é", None, "z"]), " ".join(["w"] * rng.randint(0, 40)), 7) for i in range(400)]
    rows += [(None, "a", "x y", 1), (3, "a", "x", 1), (3, "a", "x", 1), (500, "a", None, 1), (501, "empty", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    quality = spark.createDataFrame([(i, i % 2) for i in range(0, 300)] + [(3, None)], "doc_id long, quality int")
    got = mix(docs, quality).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(5), quality).collect()))
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, source, text, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, by_size = shares(sizes), {v: k for k, v in sizes.items()}
    for r in got:
        source = by_size[r.source_size]
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert mix(docs.where("false")).count() == 0


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id < 3000, 'a', 'b') as source", "'one two three' as text")
    quality = spark.range(4000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    got = mix(docs, quality).where("source_size = 9000").join(quality, "doc_id").groupBy("quality").agg(F.avg("taken")).collect()
    mean = dict(map(tuple, got))
    assert mean[1] > mean[0]
