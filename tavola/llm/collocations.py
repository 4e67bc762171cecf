"""Phrases whose words stand together more often than chance would have it.

Every word of the corpus starts a path of up to four words.  A task sorts the paths of a shard
and builds a weighted automaton from them: paths share their beginnings, and the weight of
each state says how often it was passed, which is the count of the phrase that leads there.
The automata are cut at the same phrases everywhere, so that all pieces of one range meet in
one task, where they are united and their weights summed.  Only frequent phrases leave it;
their parts are then looked up among them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.session import cut_lineage

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one holds it in this share of its places, in percent.
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
#: Words of one language that a task gathers before it builds an automaton of them.
SHARD_WORDS = 2_000_000
#: Bytes of text whose paths meet in one task.
RANGE_BYTES = 8 << 20
#: Places looked at to set the limits of a range, and the most for all ranges; they only balance the load.
PLACES, MOST_PLACES = 200, 1_000_000

_BREAK = b"\xff"  # never part of UTF-8
_TABLE = bytearray(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))
for _sign in b".,;:!?\n\v\f\r":
    _TABLE[_sign] = _BREAK[0]
_TABLE = bytes(_TABLE)

Phrase = tuple[bytes, ...]


def words_and_breaks(text: str) -> list[bytes]:
    """Lower-cased words, with a ``\\xff`` wherever a phrase can't go on."""
    return text.encode("utf-8", "replace").translate(_TABLE).replace(_BREAK, b" \xff ").split()


class CountAutomaton(NamedTuple):
    """A weighted automaton of sorted word paths.

    ``paths`` holds word numbers, 0 after a path's end, and ``weights`` how often each path
    occurs.  A state is a run of neighbouring paths that begin alike.
    """

    words: list[bytes]  # sorted; number 1 is the first
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, words: list[bytes], paths: np.ndarray, weights: np.ndarray | None = None) -> CountAutomaton:
        """Sort paths and sum the weights of equal ones."""
        bits = len(words).bit_length()
        if MAX_WORDS * bits <= 64:  # a path fits into one number, which sorts faster
            shifts = [np.uint64(bits * k) for k in reversed(range(MAX_WORDS))]
            keys = np.zeros(len(paths), np.uint64)
            for column, shift in zip(paths.T, shifts):
                keys |= column.astype(np.uint64) << shift
            if weights is None:
                keys.sort()
            else:
                order = np.argsort(keys, kind="stable")  # quick where sorted parts follow each other
                keys, weights = keys[order], weights[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            starts = np.flatnonzero(new)
            found, mask = keys[starts], np.uint64((1 << bits) - 1)
            paths = np.stack([(found >> shift & mask).astype(np.uint32) for shift in shifts], axis=1)
        else:
            high, low = _keys(paths)
            order = np.lexsort((low, high))
            high, low = high[order], low[order]
            new = np.ones(len(paths), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            starts = np.flatnonzero(new)
            paths, weights = paths[order[starts]], None if weights is None else weights[order]
        if weights is None:
            return cls(words, paths, np.diff(starts, append=len(new)))
        return cls(words, paths, np.add.reduceat(weights, starts) if len(starts) else weights)

    @classmethod
    def union(cls, parts: list[CountAutomaton]) -> CountAutomaton:
        words = sorted(dict.fromkeys(chain.from_iterable(p.words for p in parts)))
        number = {w: i for i, w in enumerate(words, 1)}
        renamed = [np.array([0, *map(number.__getitem__, p.words)], np.uint32)[p.paths] for p in parts]
        return cls.build(words, np.concatenate(renamed), np.concatenate([p.weights for p in parts]))

    def states(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First paths and weights of all states reached by ``length`` words."""
        long_enough = np.flatnonzero(self.paths[:, length - 1])
        begin = self.paths[long_enough, :length]
        new = np.ones(len(begin), bool)
        new[1:] = (begin[1:] != begin[:-1]).any(axis=1)
        starts = np.flatnonzero(new)
        return long_enough[starts], np.add.reduceat(self.weights[long_enough], starts) if len(starts) else starts

    def phrase(self, path: int, length: int) -> str:
        return b" ".join(self.words[i - 1] for i in self.paths[path, :length]).decode("utf-8", "replace")

    def cut(self, limits: list[Phrase]) -> Iterator[tuple[int, CountAutomaton]]:
        """The non-empty pieces between sorted phrases, with their position among them."""
        high, low = _keys(self.paths)
        places = [0]
        for limit in limits:
            number = []
            for word in limit:
                at = bisect_left(self.words, word)
                number.append(at + 1)
                if self.words[at:at + 1] != [word]:
                    break  # all paths that share the words so far lie wholly on either side
            a, b = (int(k[0]) for k in _keys(np.array([number + [0] * (MAX_WORDS - len(number))], np.uint32)))
            first, last = np.searchsorted(high, np.uint64(a)), np.searchsorted(high, np.uint64(a), "right")
            places.append(int(first + np.searchsorted(low[first:last], np.uint64(b))))
        for i, (a, b) in enumerate(zip(places, [*places[1:], len(self.paths)])):
            if a < b:
                used, numbers = _renumbered(self.paths[a:b], len(self.words))
                yield i, CountAutomaton([self.words[k - 1] for k in used], numbers, self.weights[a:b])

    def pack(self) -> bytes:
        """Each path is written without the words that it shares with the one before."""
        shared = np.zeros(len(self.paths), np.uint8)
        same = np.ones(len(self.paths) - 1, bool)
        for column in self.paths.T:
            same &= column[1:] == column[:-1]
            shared[1:] += same
        arcs = self.paths[np.arange(MAX_WORDS) >= shared[:, None]]
        parts = (b" ".join(self.words), shared, arcs.astype(np.uint16 if len(self.words) < 1 << 16 else np.uint32), self.weights)
        buffers = [np.frombuffer(p, np.uint8) if isinstance(p, bytes) else p.view(np.uint8) for p in parts]
        head = np.array([len(b) for b in buffers] + [arcs.size], np.int64)
        raw = b"".join([head.tobytes(), *(b.tobytes() for b in buffers)])
        return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)

    @classmethod
    def unpack(cls, packed: bytes) -> CountAutomaton:
        raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
        *sizes, n_arcs = np.frombuffer(raw, np.int64, 5).tolist()
        ends = np.cumsum([40, *sizes]).tolist()
        words, shared, arcs, weights = (raw[a:b] for a, b in zip(ends, ends[1:]))
        shared = np.frombuffer(shared, np.uint8)
        paths = np.zeros((len(shared), MAX_WORDS), np.uint32)
        new = np.arange(MAX_WORDS) >= shared[:, None]
        paths[new] = np.frombuffer(arcs, f"u{len(arcs) // max(n_arcs, 1) or 2}")
        rows = np.arange(len(shared))
        for k in range(MAX_WORDS):  # a shared word stands in the last path that didn't share it
            paths[:, k] = paths[np.maximum.accumulate(np.where(new[:, k], rows, 0)), k]
        return cls(words.split(), paths, np.frombuffer(weights, np.int64))


def _keys(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = paths.astype(np.uint64)
    return wide[:, 0] << np.uint64(32) | wide[:, 1], wide[:, 2] << np.uint64(32) | wide[:, 3]


def _renumbered(paths: np.ndarray, n_words: int) -> tuple[list[int], np.ndarray]:
    """The word numbers in use, and ``paths`` with their places from 1 on instead; 0 stays."""
    if paths.size < n_words:  # a table of all words would take longer than sorting
        used, numbers = np.unique(paths, return_inverse=True)
        numbers = numbers.reshape(-1, MAX_WORDS) + (used[0] > 0)
        return used[used > 0].tolist(), numbers.astype(np.uint32)
    seen = np.zeros(n_words + 1, bool)
    seen[paths] = True
    seen[0] = False
    return np.flatnonzero(seen).tolist(), np.cumsum(seen, dtype=np.uint32)[paths]


class Shard:
    """Gathers the words of one language until an automaton is built of them."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[_BREAK]
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = words_and_breaks(text)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.texts.append(np.zeros(1, np.uint32))
        self.size += len(words)

    def automaton(self) -> CountAutomaton:
        words = sorted(w for w in self.numbers if w != _BREAK)
        rank = np.zeros(len(self.numbers), np.uint32)
        rank[[self.numbers[w] for w in words]] = np.arange(1, len(words) + 1)
        line = np.concatenate([rank[np.concatenate(self.texts)], np.zeros(MAX_WORDS, np.uint32)])
        n = len(line) - MAX_WORDS
        paths = np.stack([line[k:n + k] for k in range(MAX_WORDS)], axis=1)
        for k in range(1, MAX_WORDS):
            paths[paths[:, k - 1] == 0, k] = 0
        return CountAutomaton.build(words, paths[paths[:, 0] > 0])


def _limits(docs: DataFrame, range_bytes: int) -> list[tuple[str, Phrase]]:
    """Phrases that cut the corpus into ranges of about equal size, from places drawn all over it."""
    size = F.octet_length("text")
    total = docs.agg(F.sum(size)).first()[0] or 0
    n_ranges = ceil(total / range_bytes)
    if n_ranges < 2:
        return []
    share = min(PLACES * n_ranges, MOST_PLACES) / total
    place = F.substring("text", (F.rand(1) * F.length("text")).cast("int"), F.lit(100))
    drawn = []
    for lang, text in docs.where(F.rand(2) < size * share).select("lang", place).collect():
        words = words_and_breaks(text)[1:MAX_WORDS + 1]
        if words and words[0] != _BREAK:
            drawn.append((lang, tuple(words[:words.index(_BREAK)] if _BREAK in words else words)))
    drawn.sort()
    return sorted({drawn[len(drawn) * i // n_ranges] for i in range(1, n_ranges)}) if drawn else []


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How often each phrase of one to four words occurs, per language: ``lang``, ``size``, ``phrase``, ``f``.

    Only phrases that occur ``min_count`` times are returned, and one of size 0 that has the
    number of all words.
    """
    docs = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    limits = _limits(docs, range_bytes)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pieces(lang: str) -> pd.DataFrame:
            begin = bisect_left(limits, (lang,))
            own = [phrase for other, phrase in limits[begin:] if other == lang]
            cut = shards.pop(lang).automaton().cut(own)
            return pd.DataFrame([(lang, begin + i, piece.pack()) for i, piece in cut], columns=["lang", "part", "automaton"])

        shards: dict[str, Shard] = defaultdict(Shard)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                shards[lang].add(text)
                if sum(s.size for s in shards.values()) >= SHARD_WORDS:
                    yield pieces(max(shards, key=lambda k: shards[k].size))
        for lang in list(shards):
            yield pieces(lang)

    def unite(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        whole = CountAutomaton.union([CountAutomaton.unpack(a) for a in pieces["automaton"]])
        found = [(key[0], 0, "", int(whole.weights.sum()))]
        for size in range(1, MAX_WORDS + 1):
            paths, counts = whole.states(size)
            # The first and the last state may go on in the neighbouring ranges.
            keep = counts >= min_count
            keep[:1] = keep[-1:] = True
            found += [(key[0], size, whole.phrase(p, size), int(f)) for p, f in zip(paths[keep], counts[keep])]
        return pd.DataFrame(found, columns=["lang", "size", "phrase", "f"])

    return (docs.mapInPandas(build, "lang string, part int, automaton binary")
            .groupBy("lang", "part").applyInPandas(unite, "lang string, size int, phrase string, f long")
            .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("size") == 0) | (F.col("f") >= min_count)))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The strongest phrases of two to four words per language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  Null texts count as
    empty and a null language as ``und``.  Phrases don't cross ``. , ; : ! ?`` or line ends.

    A phrase that occurs ``a`` times and whose parts occur ``l`` and ``r`` times scores
    ``2000000 * a / (l + r)``, rounded down, at the cut where that is least.  Phrases that
    mostly occur within a longer frequent one are left out.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; without
    any frequent phrase, no rows.
    """
    counts = cut_lineage(phrase_counts(docs, min_count, range_bytes))
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), "size", words.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    single = counts.where("size between 1 and 3")
    scored = (cuts.join(single.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(single.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    covers = (phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer").cast("decimal(20, 0)") < COVERED_PERCENT * F.col("a").cast("decimal(20, 0)"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the corpus."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
