"""Extract the main text of web pages.

Every block element of a page is judged by boosted trees from the density of text below
it, the words in its and its ancestors' attributes, its depth and its siblings.  The
judgements are then made consistent from top to bottom: on any path from the page to a
leaf there is at most one stretch of main text, so what stands inside a menu can't be
article again, and what is cut out of an article stays out with all that it holds.

The trees learn from page layouts that :func:`example_page` composes, as real pages come
without labels.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import boosting

#: Example layouts that the trees learn from.
EXAMPLES = 400
#: Pages judged at a time.
BATCH = 200

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head script style template noscript title svg textarea select iframe object canvas".split())
#: Elements that can stand in a head. Any other ends it, as the tags around head and body may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that the start of another one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words that sites join with others, as in ``navbar`` or ``topmenu``.
_JOINED = re.compile(r"^(nav|menu|comment|sidebar|breadcrumb|advert)(?=..)|(?<=..)(nav|menu|comments?|sidebar|breadcrumbs?|adverts?)$")
#: What is left unread at the end of a page if a tag or comment isn't closed.
_UNCLOSED = re.compile(r"<[A-Za-z/!?]")


def name_tokens(names: str) -> list[str]:
    """The words in an element's names, and those that are part of a longer one."""
    words = [t.lower() for t in _TOKEN.findall(names)]
    return words + [part for w in words for found in _JOINED.findall(w) for part in found if part]


@dataclass
class Page(HTMLParser):
    """The block elements of a page in order, each with its parent, and the text blocks in them."""

    tags: list[str] = field(default_factory=lambda: [""])
    tokens: list[list[str]] = field(default_factory=lambda: [[]])
    parent: list[int] = field(default_factory=lambda: [-1])
    labels: list[bool] = field(default_factory=lambda: [False])
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: Counter = field(default_factory=Counter)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.run, self.hidden, self.link = [0], [], [], False
        self.named = Counter()  # open elements by name, so that a stray end tag needs no search

    @classmethod
    def of(cls, html: str) -> Page:
        page = cls()
        page.feed(html)
        if _UNCLOSED.match(page.rawdata):
            page.rawdata = ""
        page.close()
        page._end_run()
        return page

    def _end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self.texts.append((self.open[-1], text))
            self.run = []

    def _leave(self) -> None:
        self.named[self.tags[self.open.pop()]] -= 1

    def _show(self) -> None:
        self.named[self.hidden.pop()] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if len(self.hidden) == 1 and self.hidden[0] == "head" and tag not in IN_HEAD:
            self._show()
        if tag in HIDDEN or self.hidden and tag == "noframes":
            if not self.hidden or tag != "head":
                self.hidden.append(tag)
                self.named[tag] += 1
            return
        if self.hidden:
            return
        if tag == "a":
            self.link = True
        elif tag == "br":
            self._end_run()
        elif tag in BLOCKS:
            if tag not in ("html", "body") and "body" not in self.tags[:3]:
                self.handle_starttag("body", [])
            self._end_run()
            if self.tags[self.open[-1]] == "p":
                self._leave()
            while self.tags[self.open[-1]] in ENDS.get(tag, ()):
                self._leave()
            given = dict(attrs)
            named = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
            label = given.get("data-main")
            self.labels.append(self.labels[self.open[-1]] if label is None else label == "1")
            self.tags.append(tag)
            self.tokens.append([f"<{tag}>", *name_tokens(named)])
            self.parent.append(self.open[-1])
            if tag not in EMPTY:
                self.open.append(len(self.tags) - 1)
                self.named[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if self.named[tag] and tag not in BLOCKS:
                while self.named[tag]:
                    self._show()
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self._end_run()
            if self.named[tag]:
                while self.tags[self.open[-1]] != tag:
                    self._leave()
                self._leave()

    def handle_data(self, data: str) -> None:
        if len(self.hidden) == 1 and self.hidden[0] == "head" and data.strip():
            self._show()
        if not self.hidden:
            self.run.append(data)
            if self.link:
                self.linked[self.open[-1]] += len(data)


def features(page: Page, evidence: dict[str, float]) -> np.ndarray:
    """One row per element; ``evidence`` tells how strongly an attribute word speaks for main text."""
    n, parent = len(page.tags), page.parent
    length, stops = [0] * n, [0] * n
    for node, text in page.texts:
        length[node] += len(text)
        stops[node] += text.count(".") + text.count(",")
    links, tags, children = [page.linked[i] for i in range(n)], [1] * n, [0] * n
    for i in range(n - 1, 0, -1):
        for total in (length, stops, links, tags):
            total[parent[i]] += total[i]
        children[parent[i]] += 1
    place, seen, depth, low, high, own = [0] * n, [0] * n, [0] * n, [0.0] * n, [0.0] * n, [(0.0, 0.0)] * n
    for i in range(1, n):
        up = parent[i]
        place[i], depth[i] = seen[up], depth[up] + 1
        seen[up] += 1
        known = [evidence.get(t, 0.0) for t in page.tokens[i]]
        own[i] = min(known), max(known)
        low[i], high[i] = min(low[up], own[i][0]), max(high[up], own[i][1])
    up = np.array(parent)
    up[0] = 0
    length, links, tags, children, place, stops = (np.array(x, float) for x in (length, links, tags, children, place, stops))
    siblings = np.maximum(children[up] - 1, 0)
    return np.column_stack([
        np.log1p(length), links / (length + 1), length / tags, stops / (length + 1), depth, siblings,
        place / (siblings + 1), np.log1p((length[up] - length) / (siblings + 1)), length / (length[up] + 1), own, low, high])


def consistent(parent: list[int], odds: np.ndarray) -> list[bool]:
    """The most likely choice of main-text elements with one stretch at most on every path."""
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    above, main, below = no.tolist(), yes.tolist(), no.tolist()
    for i in range(len(parent) - 1, 0, -1):
        above[parent[i]] += max(above[i], main[i])
        main[parent[i]] += max(main[i], below[i])
        below[parent[i]] += below[i]
    state = ["main" if main[0] > above[0] else "above"]
    for i in range(1, len(parent)):
        over = state[parent[i]]
        if over == "above":
            state.append("main" if main[i] > above[i] else "above")
        else:
            state.append("main" if over == "main" and main[i] > below[i] else "below")
    return [s == "main" for s in state]


@dataclass(frozen=True)
class Extractor:
    trees: boosting.BoostedTrees
    evidence: dict[str, float]

    def extract(self, pages: list[str | None]) -> list[str]:
        parsed = [Page.of(html or "") for html in pages]
        rows = [features(p, self.evidence) for p in parsed]
        odds = np.split(self.trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
        return [self._text(p, o) for p, o in zip(parsed, odds)]

    @staticmethod
    def _text(page: Page, odds: np.ndarray) -> str:
        main = consistent(page.parent, odds) if len(page.tags) > 1 else [True]  # text without elements is all there is
        return " ".join(text for node, text in page.texts if main[node])


#: Names that sites give to the parts of a page, for the example layouts.
MAIN = ["<article>", "<main>", "<article class='post'>", "<div class='content'>", "<div id='article-body'>", "<section class='story'>",
        "<div class='entry-content'>", "<div role='main'>", "<div class='post-text'>"]
AROUND = ["<nav>", "<nav class='menu'>", "<header>", "<footer>", "<aside>", "<div class='sidebar'>", "<div class='navigation'>",
          "<div id='footer'>", "<div id='header'>", "<ul class='breadcrumbs'>", "<div class='cookie-notice'>", "<div class='copyright'>",
          "<div class='widget'>", "<form class='search'>", "<form class='login'>"]
ANYWHERE = ["<div class='ad'>", "<div class='ads banner'>", "<div class='advertisement'>", "<div class='sponsored promo'>", "<aside>",
            "<section class='comments'>", "<div id='comments'>", "<ol class='comment-list'>", "<div class='notice'>", "<form>",
            "<div class='newsletter signup'>", "<div class='share social'>", "<div class='related'>", "<div class='consent'>",
            "<div class='nav'>", "<nav>", "<ul class='navbar'>", "<ul class='menu'>", "<div class='breadcrumb'>", "<div class='pagination'>",
            "<div id='disqus_thread'>", "<div id='respond'>", "<div class='replies'>", "<div class='discussion'>"]


def example_page(rng: random.Random) -> str:
    """A made-up page whose elements say in ``data-main`` whether they hold main text."""
    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) + rng.choice(["", "", "", "", ",", "."])
                        for _ in range(rng.randint(least, most)))

    def part(tag: str, main: bool, inside: str) -> str:
        name = re.match(r"<(\w+)", tag)[1]
        return f"{tag[:-1]} data-main='{int(main)}'>{inside}</{name}>"

    def other(tag: str) -> str:
        links = "".join(f"<li><a href='#'>{words(1, 4)}</a></li>" for _ in range(rng.randint(1, 9)))
        inside = [f"<ul>{links}</ul>", f"<p>{words(3, 40)}</p>", words(1, 30), "".join(f"<div><p>{words(3, 60)}</p></div>" for _ in range(3))]
        return part(tag, False, rng.choice(inside))

    blocks = [f"<h1>{words(2, 12)}</h1>"] * rng.randint(0, 1)
    for _ in range(rng.choice((1, 1, 2, 4, 8, 20))):
        blocks.append(rng.choice([f"<p>{words(1, 120)}</p>"] * 6 + [f"<h2>{words(1, 8)}</h2>", f"<ul><li>{words(2, 20)}</li><li>{words(2, 9)}</li></ul>",
                                                                    f"<blockquote>{words(5, 40)}</blockquote>", f"{words(5, 60)}<br>"]))
        if rng.random() < 0.12:
            blocks.append(other(rng.choice(ANYWHERE)))
    bare = rng.random() < 0.15  # main text right in the body
    around = [other(rng.choice(AROUND + ANYWHERE)) for _ in range(rng.choice((0, 0, 1, 2, 4, 7)) if bare else rng.randint(1, 7))]
    around.insert(rng.randint(0, len(around)), "".join(blocks) if bare else part(rng.choice(MAIN), True, "".join(blocks)))
    body = "".join(around)
    return f"<html><head><title>{words(2, 5)}</title></head><body data-main='{int(bare)}'>{f'<div>{body}</div>' if rng.random() < 0.4 else body}</body></html>"


@cache
def trained(examples: int = EXAMPLES, seed: int = 7) -> Extractor:
    """Trees fitted on made-up layouts; the same numbers give the same trees."""
    rng = random.Random(seed)
    pages = [Page.of(example_page(rng)) for _ in range(examples)]
    counts = {True: Counter(), False: Counter()}
    for page in pages:
        for up, tokens, label in zip(page.parent, page.tokens, page.labels):
            if up < 0 or page.labels[up] != label or page.tags[up] in ("body", "div"):
                counts[label].update(set(tokens))
    evidence = {t: float(np.log((counts[True][t] + 0.5) / (counts[False][t] + 0.5))) for t in counts[True] | counts[False]}
    rows = np.concatenate([features(p, evidence) for p in pages])
    return Extractor(boosting.fit(rows, np.concatenate([p.labels for p in pages]).astype(float)), evidence)


def main_text(html: Column, extractor: Extractor | None = None) -> Column:
    """The main text of a page, its blocks joined by a space; empty for null and where there is none."""
    extractor = extractor or trained()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([text for at in range(0, len(pages), BATCH) for text in extractor.extract(pages.iloc[at:at + BATCH].tolist())], dtype=object)

    return extract(html)


def text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
