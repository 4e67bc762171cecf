"""Documents that share most of their word shingles, found with prefix trees.

Sets within the wanted similarity differ in few shingles.  So if shingles are dealt over
one part more than that, some part is the same in both.  Sets that have a whole part in common
meet in a group, and nothing else is compared.

In a group, the sets are stored in a trie, the group's most common shingles first.  A search
counts the overlap with a shared beginning once for all sets below it and leaves a subtree as
soon as too few shingles remain to reach the similarity.  Sets that were found leave the trie
and search it in turn, so a group of near copies costs little more than one search.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.session import cut_lineage, free_shuffles

SHINGLE_WORDS = 4
#: Least size of the intersection in percent of the union.
PERCENT = 85
#: Shingles that are compared in one task at a time; larger groups are split into blocks of this size.
BLOCK_SHINGLES = 1_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different word shingles; fewer words are one shingle."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = np.full(n, size, np.uint64)
    for k in range(size):
        joined = _mixed(joined + hashes[k:n + k])
    return np.unique(joined)


def _size_classes(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """Number and largest size of the classes in which sets of ``n`` shingles look for partners.

    A pair meets in the class of its larger set; classes grow by half.
    """
    largest, low, number = n * 100 // percent, 1, 0
    while low <= largest:
        high = max(low + 1, low * 3 // 2)
        if high > n:
            yield number, high - 1
        low, number = high, number + 1


def part_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set's parts; different sets of the wanted similarity share at least one.

    Equal parts may both be empty, so some parts are added to spare.  A set with more empty
    parts than that also gets the keys of those.
    """
    mixed, keys = _mixed(hashes), [np.empty(0, np.uint64)]
    for number, largest in _size_classes(len(hashes), percent):
        differing = 2 * largest * (100 - percent) // (100 + percent)
        if not differing:
            continue
        spare = 1 + (differing + 1) // 12
        parts = differing + 1 + spare
        part = (hashes % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mixed)
        filled = np.bincount(part, minlength=parts) > 0
        named = _mixed(sums + _mixed(np.arange(parts, dtype=np.uint64) + np.uint64(number << 40)))
        keys.append(named if parts - filled.sum() > spare else named[filled])
    return np.concatenate(keys).view(np.int64)


class Node:
    """A stretch of shingles shared by all sets below it."""

    __slots__ = ("run", "last", "parent", "children", "members", "open", "least", "rest")

    def __init__(self, run: Iterable[int], last: int, parent: Node | None, n_open: int, least: int, rest: int) -> None:
        self.run, self.last, self.parent, self.open = frozenset(run), last, parent, n_open
        self.least, self.rest = least, rest  # smallest set below, most shingles of a set still to come
        self.children: list[Node] = []
        self.members: list[int] = []


class ShingleTrie:
    """Sets of shingles in one global order, to be searched by similarity."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT) -> None:
        self.percent, self.sizes = percent, [len(s) for s in sets]
        values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        rank[counts == 1] = -1  # shared with no other set
        ends = np.cumsum(self.sizes)
        self.paths = [np.sort(p[p >= 0]).tolist() for p in np.split(rank[which], ends[:-1])]
        self.place: list[Node] = [None] * len(sets)
        self._grow(sorted(range(len(sets)), key=self.paths.__getitem__))

    def _grow(self, order: list[int]) -> None:
        paths = self.paths
        work = [(0, len(order), 0, None)]
        while work:
            low, high, depth, parent = work.pop()
            first, final, end = paths[order[low]], paths[order[high - 1]], depth
            while end < len(first) and first[end] == final[end]:
                end += 1
            own = order[low:high]
            node = Node(first[depth:end], first[end - 1] if end else -1, parent, high - low,
                        min(self.sizes[i] for i in own), max(len(paths[i]) for i in own) - end)
            if parent:
                parent.children.append(node)
            else:
                self.root = node
            while low < high and len(paths[order[low]]) == end:
                node.members.append(order[low])
                self.place[order[low]] = node
                low += 1
            while low < high:
                after = bisect_right(order, paths[order[low]][end], low, high, key=lambda i: paths[i][end])
                work.append((low, after, end, node))
                low = after

    def remove(self, member: int) -> None:
        node = self.place[member]
        node.members.remove(member)
        while node:
            node.open -= 1
            node = node.parent

    def search(self, member: int) -> list[int]:
        """All sets still stored that are similar to a set, itself left out if it was removed."""
        path, size, percent = self.paths[member], self.sizes[member], self.percent
        wanted, found, work = set(path), [], [(self.root, 0)]
        while work:
            node, overlap = work.pop()
            if not node.open:
                continue
            overlap += len(node.run & wanted)
            to_come = min(node.rest, len(path) - bisect_right(path, node.last))
            if (100 + percent) * (overlap + to_come) < percent * (size + node.least):
                continue
            found += [i for i in node.members if (100 + percent) * overlap >= percent * (size + self.sizes[i])]
            work += [(child, overlap) for child in node.children]
        return found


def similar_groups(sets: list[np.ndarray], labels: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between labels that connect all similar sets; sets with one label count as connected."""
    trie, links = ShingleTrie(sets, percent), []
    alike: dict[int, list[int]] = {}
    for i, label in enumerate(labels):
        alike.setdefault(label, []).append(i)
    while alike:
        start = next(iter(alike))
        waiting = alike.pop(start)
        for member in waiting:
            trie.remove(member)
        while waiting and alike:
            for found in trie.search(waiting.pop()):
                if labels[found] in alike:
                    links.append((start, labels[found]))
                    more = alike.pop(labels[found])
                    for member in more:
                        trie.remove(member)
                    waiting += more
    return links


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Members of groups of two or more, with the number of blocks that their group needs."""
    sizes = (members.groupBy("pot").agg(F.count("*").alias("count"), F.ceil(F.sum("n") / block_shingles).alias("blocks"))
             .where("count > 1").drop("count"))
    return members.join(sizes, "pot").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents are linked
    if their sets have at least ``percent`` of the union in common.  Returns one row per input
    row: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the group).  Texts
    without words, nulls included, are linked with nothing.  A null id belongs to a group but
    never names it, unless the group has no other.

    Equal sets are compared once.  At first each set only joins one group, which connects nearly
    all near copies; then the groups whose sets aren't all connected yet are searched in full,
    large ones in pairs of blocks.
    """
    @F.pandas_udf("n long, digest binary, keys array<long>")
    def described(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, shingle_words) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                             "keys": [part_keys(s, percent) for s in sets]})

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, shingle_words).tobytes() for t in texts], dtype=object)

    text_key = F.xxhash64("text")
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_key.alias("text_key"), described("text").alias("d"))
                       .select("row", "doc_id", "text_key", "d.*"))
    sets = cut_lineage(rows.where("n > 0").groupBy("digest", "n")
                       .agg(F.min(F.struct("row", "doc_id", "text_key")).alias("one"), F.min("doc_id").alias("first"))
                       .select("digest", "n", F.col("one.row").alias("node"), "one.doc_id", "one.text_key", "first"))
    keys = rows.select("row", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("row").alias("pot"), F.max("row").alias("last")).where("pot < last").select("key", "pot")
    met = keys.join(shared, "key").select("pot", "row").distinct()
    members = cut_lineage(met.join(rows.select("row", "digest"), "row").join(sets.select("digest", "node", "n"), "digest")
                          .select("pot", "node", "n").distinct())
    del keys, shared, met
    free_shuffles(docs.sparkSession)

    once = _blocks(members.groupBy("node", "n").agg(F.min("pot").alias("pot")), block_shingles)
    several = members.groupBy("pot").count().where("count > 1").select("pot")
    needed = members.join(several, "pot", "left_semi").select("node").distinct().join(sets, "node").select("node", "doc_id", "text_key")
    texts = docs.select(F.col("doc_id").alias("id"), text_key.alias("same_text"), "text")
    stored = cut_lineage(texts.join(needed, (F.col("same_text") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
                         .select("node", hashed("text").alias("hashes")))
    free_shuffles(docs.sparkSession)

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        links = similar_groups([np.frombuffer(h, np.uint64) for h in group["hashes"]], group["label"].tolist(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def linked(groups: DataFrame, *by: str) -> DataFrame:
        return groups.join(stored, "node").select(*by, "node", "label", "hashes").groupBy(*by).applyInPandas(connect, "a long, b long")

    near = cut_lineage(linked(once.withColumn("label", F.col("node")), "pot", "block"))
    free_shuffles(docs.sparkSession)
    labels = near.select(F.col("b").alias("node"), F.col("a").alias("label"))
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = labelled.groupBy("pot").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("pot")
    left = _blocks(labelled.join(apart, "pot", "left_semi"), block_shingles)
    pairs = (left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    far = cut_lineage(linked(pairs, "pot", "low", "high").distinct())
    roots = connected_components(far).select(F.col("node").alias("label"), "root") if not far.isEmpty() else None

    named = sets.select("digest", "node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = named.join(roots, "label", "left").withColumn("root", F.coalesce("root", "label")) if roots else named.withColumn("root", F.col("label"))
    named = cut_lineage(named.select("digest", "first", "root"))
    names = named.groupBy("root").agg(F.min("first").alias("name"))
    return (rows.select("doc_id", "n", "digest").join(named.join(names, "root").select("digest", "name"), "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("name")).alias("component_id")))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
