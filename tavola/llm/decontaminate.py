"""Find and remove benchmark passages in training text.

All benchmark items go into one suffix automaton over words.  A document is streamed
through it word by word, which tells at each word how long a passage ending there also
stands in some item.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that a document and an item must share in a row.
WINDOW = 13
#: A document is contaminated if at least one in so many of its words is hit.
COVERAGE = 20
#: Words of benchmark text in one automaton (some 300 bytes each); a larger benchmark is split.
AUTOMATON_WORDS = 500_000

#: Upper case becomes lower case, all other ASCII characters but digits and letters a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class Automaton:
    """A suffix automaton of several word sequences; state 0 is the empty one.

    Items shorter than the window count as windows of their own length.
    """

    window: int = WINDOW
    step: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: Items with a full window that ends in this state, by state.
    items: dict[int, set] = field(default_factory=dict)
    #: (length, item) of short items that this state ends with.
    short: dict[int, list] = field(default_factory=dict)
    grams: set = field(default_factory=set)
    gram: int = 0
    stride: int = 1

    @classmethod
    def of(cls, items: list[tuple[object, list[bytes]]], window: int = WINDOW) -> Automaton:
        made, items = cls(window), [(k, words) for k, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = made._extend(last, word)
        ends: dict[int, list] = {}
        for key, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = made.step[state][word]
                if n >= window:
                    made.items.setdefault(made._window_state(state), set()).add(key)
            if len(words) < window:
                while made.length[made.link[state]] >= len(words):
                    state = made.link[state]
                ends.setdefault(state, []).append((len(words), key))
        if ends:
            for state in sorted(range(1, len(made.link)), key=made.length.__getitem__):
                if found := ends.get(state, []) + made.short.get(made.link[state], []):
                    made.short[state] = found
        if items:
            least = min(window, *(len(words) for _, words in items))
            made.gram = min(3, least)
            made.stride = least - made.gram + 1
            made.grams = {g for _, words in items for g in zip(*(words[i:] for i in range(made.gram)))}
        return made

    def _extend(self, last: int, word: bytes) -> int:
        if (there := self.step[last].get(word)) is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.step[last][word]
            self.link[new] = there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        return new

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Give the strings that reach ``state`` from ``before`` a state of their own."""
        new = self._state(self.length[before] + 1, dict(self.step[state]), self.link[state])
        self.link[state] = new
        while before >= 0 and self.step[before].get(word) == state:
            self.step[before][word] = new
            before = self.link[before]
        return new

    def _state(self, length: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside occurring windows, disjoint and in order, and the items they are from."""
        # Every window holds one of the groups of words that start at each stride.
        if not self.gram or self.grams.isdisjoint(zip(*(words[i::self.stride] for i in range(self.gram)))):
            return [], set()
        spans, found, state, size = [], set(), 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if word not in self.step[state]:
                continue
            state, size, hit = self.step[state][word], size + 1, 0
            if size >= self.window:
                hit = self.window
                found |= self.items[self._window_state(state)]
            for n, key in self.short.get(state, ()):
                if n <= size:
                    hit = max(hit, n)
                    found.add(key)
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


def _automata(benchmark: DataFrame, window: int) -> list[Automaton]:
    """Automata that hold all items together, each of a bounded size."""
    sized = benchmark.select("item_id", "text", F.length(F.coalesce("text", F.lit(""))).alias("n"))
    parts = 1 + (sized.agg(F.sum("n")).first()[0] or 0) // (4 * AUTOMATON_WORDS)
    for part in range(parts):
        rows = sized.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield Automaton.of([(r.item_id, words_of(r.text)) for r in rows], window)


def _scan(text: Column, automaton: Automaton) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<from:int,to:int>>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans, found = automaton.matches(words := words_of(text))
            rows.append((len(words), [{"from": a, "to": b} for a, b in spans], [str(k) for k in found if k is not None]))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan(text)


def benchmark_overlap(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """What ``text`` shares with the items of ``benchmark`` (``item_id``, ``text``).

    A struct of ``n_words``, ``n_hit`` (words inside an occurring window), ``spans`` (from,
    to: word positions, may overlap), ``items`` (ids as strings, sorted) and ``contaminated``.
    A text that is null or has no words has zeros and no items.  Items without words are
    ignored, and an item without an id is found but not listed.
    """
    scans = [_scan(text, automaton) for automaton in _automata(benchmark, window)]
    spans = F.array_sort(reduce(F.concat, [s["spans"] for s in scans]))
    items = F.array_sort(F.array_distinct(reduce(F.concat, [s["items"] for s in scans])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct((done["n"] + F.greatest(s["to"] - F.greatest(s["from"], done["end"]), F.lit(0))).alias("n"),
                                 F.greatest(s["to"], done["end"]).alias("end")),
        lambda done: done["n"])
    n_words = scans[0]["n_words"]
    return F.struct(n_words.alias("n_words"), covered.alias("n_hit"), spans.alias("spans"), items.alias("items"),
                    ((covered > 0) & (COVERAGE * covered >= n_words)).alias("contaminated"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans``, and without what stands between them."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    return cut(text, spans)


def _cut(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    raw, ends, at = text.encode("utf-8", "replace"), [], 0
    folded = raw.translate(_FOLD)
    for word in folded.split():
        at = folded.index(word, at)
        ends.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for span in spans:
        start, stop = ends[span["from"]][0], ends[span["to"] - 1][1]
        kept.append(raw[at:max(at, start)])
        at = max(at, stop)
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    overlap = benchmark_overlap(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", overlap.alias("o")).select(
        "doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"), "o.contaminated")
