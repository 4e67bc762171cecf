"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tavola.llm import simhash
from tavola.llm.components import connected_components
from tavola.llm.exact_dedup import exact_duplicates
from tavola.llm.simhash import fingerprint, near_duplicates, near_links

SCHEMA = "doc_id long, text string, row string, n int, name string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def test_equal_texts_are_grouped_whatever_their_length_and_spacing(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abcé ", k=400))
    texts = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (6, " \n"), (7, long), (8, long[:-1] + "x"),
             (9, long.replace("a", "a ")), (10, long + long), (11, long + "\t" + long), (12, "a b"), (None, "ab"), (2, "ab")]
    got = exact_duplicates(table(spark, texts), block_bytes=16).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    want = []
    for bare, rows in groups.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2] or 0))
        digest = hashlib.sha256(bare.encode()).hexdigest()
        want += [(i, rows[0][2], len(rows), k == 0, digest) for k, (_, _, i) in enumerate(rows)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_documents_give_no_groups(spark):
    assert exact_duplicates(table(spark, [])).count() == 0
    assert near_duplicates(table(spark, [])).count() == 0


def components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
             + [(-5, 300), (300, 300), (7, 3)])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for link in links for n in link}
    assert {r.node: r.root for r in got.collect()} == components(links, nodes)
    assert got.count() == len(nodes)


def test_links_connect_exactly_what_is_within_the_distance(spark):
    rng = random.Random(3)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for bit in rng.sample(range(64), rng.choice((1, 2, 3))):
                value ^= 1 << bit
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")
    for most in (0, 1, 2, 3):
        close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most]
        got = [tuple(r) for r in near_links(rows, most).collect()]
        assert components(got, prints) == components(close, prints), most


def test_grid_of_midpoints_is_not_sent_to_all_tasks(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(simhash, "cut_lineage", lambda df: steps.append(df) or df)
    near_links(spark.range(300).select(F.xxhash64("id").alias("fp")))
    steps[0].collect()
    plan = steps[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_duplicates_with_odd_texts(spark):
    words = " ".join(f"word{i}" for i in range(300))
    texts = [(5, words), (3, words.upper()), (9, "x y z"), (1, None), (2, "  "), (4, "one"), (None, "one"), (7, "one")]
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    by_id = {k[0]: v for k, v in got.items()}
    assert (by_id[5], by_id[3], by_id[1], by_id[2], by_id[4], by_id[7], by_id[None]) == (3, 3, 1, 1, 4, 4, 4)
    assert (1, "0" * 16) in got


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    text = "The QUICK brown\tfox é jumps over The QUICK brown fox"
    words = "the quick brown fox é jumps over the quick brown fox".split()
    shingles = [(" ".join(words[i:i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % (1 << 64) == want
