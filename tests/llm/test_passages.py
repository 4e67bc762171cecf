"""Repeated passages against a search through all places."""

import random
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from tavola.llm.substring_dedup import _cut, repeated_passages
from tavola.llm.suffixes import repeats


def test_groups_are_the_equal_strings():
    rng = random.Random(1)
    for _ in range(60):
        strings = [rng.choices(range(1, rng.choice((2, 3, 5, 250))), k=rng.randint(1, 60)) for _ in range(6)]
        strings.append(strings[0] + strings[1])
        text = np.array([x for s in strings for x in [*s, 0]])
        length = rng.randint(1, 12)
        order, group = repeats(text, length)
        groups = {}
        for i, g in zip(order.tolist(), group.tolist()):
            string = tuple(text[i:i + length].tolist())
            if len(string) == length and 0 not in string:
                groups.setdefault(string, set()).add(g)
        assert all(len(g) == 1 for g in groups.values())
        assert len({min(g) for g in groups.values()}) == len(groups)


def plain(texts, length=100):
    seen, out = set(), []
    for i, text in sorted(texts, key=lambda t: (t[0] is None, t[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone[at:at + length] = True
            seen.add(string)
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        left = bytes(np.frombuffer(data, np.uint8)[~gone])
        out.append((i, len(data), int(gone.sum()), runs, sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("together", [1 << 20, 2000, 0])
def test_removed_bytes_are_those_of_a_plain_search(spark, tmp_path, monkeypatch, together):
    monkeypatch.setattr("tavola.llm.substring_dedup.TEXT_BYTES", together)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 80))) for _ in range(12)]
    line = "This line of sixty bytes stands in very many of the documents."
    texts = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 1000), (4, "ab" * 700), (5, passages[0]), (6, passages[0]), (None, passages[0]), (None, passages[1])]
    for i in range(7, 200):
        parts = []
        for _ in range(rng.randint(1, 6)):
            passage = rng.choice(passages)
            parts.append(rng.choice([passage, passage[rng.randint(0, 80):], passage.replace("a", "b", 1), " ".join(word() for _ in range(40)),
                                     f"{word()} {line} {word()}"]))
        texts.append((i, rng.choice(["", " ", "\n"]).join(parts)))
    rng.shuffle(texts)
    spark.createDataFrame([(*t, "r") for t in texts], "doc_id long, text string, row string").repartition(3).write.parquet(f"{tmp_path}/d")
    got = repeated_passages(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain(texts)))
    assert repeated_passages(spark.read.parquet(f"{tmp_path}/d").where("false")).count() == 0


@pytest.mark.parametrize("together", [1 << 20, 0])
def test_short_runs_that_stand_nowhere_else_are_compared_with_themselves(spark, tmp_path, monkeypatch, together):
    monkeypatch.setattr("tavola.llm.substring_dedup.TEXT_BYTES", together)
    rng, texts = random.Random(5), []
    for period in (1, 4, 50):
        for size in (101, 104, 150, 151, 200, 226, 230, 353):
            unit = chr(48 + len(texts)) + "".join(rng.choices("abcdefgh", k=period - 1))
            around = ["".join(rng.choices("stuvwxyz ", k=rng.choice((0, 30, 200)))) for _ in range(2)]
            texts.append((len(texts), around[0] + (unit * size)[:size] + around[1]))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    want = plain(texts)
    assert sum(n > 0 for _, _, n, _, _ in want) > 16
    got = repeated_passages(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert sorted(map(tuple, got)) == want


def test_a_common_line_is_spread_over_many_groups():
    rng = random.Random(3)
    line = b"This line of sixty bytes stands in very many of the documents."
    around = lambda: bytes(rng.choices(b"abcdefgh ", k=200))
    batches = [pd.DataFrame({"doc_id": range(i, i + 500), "row": range(i, i + 500), "start": 0, "text": [around() + line + around() for _ in range(500)]})
               for i in range(0, 2000, 500)]
    cut = pd.concat(_cut(iter(batches)))
    assert cut.groupby("key").size().max() > 1000
    assert cut.groupby(["key", "salt"]).size().max() <= len(batches)
