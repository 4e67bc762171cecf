"""Tokens, toxicity, page text and archives against the library, held-out rows and round trips."""

import gzip
import html as entities
import math
import random
import re
import sys
from hashlib import sha1
from itertools import product

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tavola.llm import html, toxicity, warc
from tavola.llm.tokens import TokenCounter, read_model, token_report, whole_words


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_token_counts_equal_the_tokenizer(spark, folder):
    tokenizer = SentencePieceProcessor(model_proto=read_model())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r for r in token_report(spark, folder).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(tokenizer.encode(t)) for i, t in texts.items()}
    assert all(r.n_bytes == len(texts[i].encode()) and r.over_limit == (r.n_tokens > 4096) for i, r in got.items())


def test_token_counts_of_odd_texts(monkeypatch):
    monkeypatch.setattr("tavola.llm.tokens.REMEMBERED", 20_000)
    model, rng = read_model(), random.Random(2)
    tokenizer, counter = SentencePieceProcessor(model_proto=model), TokenCounter(model, whole_words(model))
    texts = ["", " ", "  ", "a  b", " a", "a ", "\n", "a\n\n b", "<s> </s>", "▁", "a▁▁b", "　x ", "é ﬁ", "\x00", "😀 x" * 50, "x" * 5000]
    texts += ["".join(rng.choices("ab é\n▁  \t.zß", k=rng.randint(1, 40))) for _ in range(2000)]
    assert [counter.count(t) for t in texts] == [len(tokenizer.encode(t)) for t in texts]
    assert counter.count(None) == 0


def test_toxicity_of_held_out_documents_and_misspellings(spark, folder):
    big = folder.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{big}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.toxicity_report(spark, big).join(labels, "doc_id").where("held_out").collect()
    hits = [r.predicted for r in got if r.toxic]
    false = [r.predicted for r in got if not r.toxic]
    assert sum(hits) > 0.6 * len(hits) and sum(false) < 0.03 * len(false)  # some 350 toxic texts in four languages to learn from
    model = toxicity.train(docs, labels)
    assert model.score("the and of idiott the worthles er on") > 0.5 > model.score("the and of the er on")
    assert model.score(None) == model.score("") < 0.5


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, toxic int"))
    assert [r[0] < 0.5 for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()] == [True, True]


def test_main_text_of_articles(spark, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in html.text_report(spark, folder).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        want = " ".join(entities.unescape(re.sub("</?b>", "", re.sub("</?(p|h1)>|<br>", "\n", article))).split())
        assert r.text == want and r.n_chars == len(want)


def test_main_text_of_layouts_not_learned_from():
    rng, extractor = random.Random(2024), html.trained()
    right = total = 0
    for _ in range(200):
        page = html.Page.of(html.example_page(rng))
        chosen = html.consistent(page.parent, extractor.trees.log_odds(html.features(page, extractor.evidence)))
        for node, text in page.texts:
            total += len(text)
            right += len(text) * (chosen[node] == page.labels[node])
    assert right > 0.98 * total


def test_main_text_leaves_out_comments_and_survives_broken_pages():
    page = """<body><header>Site</header><nav><a href=/>Home</a></nav><article><h1>A&amp;B</h1><p>First <i>par</i>t,
      of the text.<p>Second&nbsp;part, as long as it takes.<div class="ad">Buy now</div>
      <section class="comments"><p>I liked it.</p></section></article><script>var x = "</p>";</script><footer>Bye</footer>"""
    extract = html.trained().extract
    assert extract([page]) == ["A&B First part, of the text. Second part, as long as it takes."]
    assert extract([None, "", "</p>", "just text", "<div>" * 3000]) == ["", "", "", "just text", ""]
    assert extract([]) == []


def test_main_text_of_pages_that_leave_out_tags_around_head_and_body():
    extract = html.trained().extract
    head = "<head><meta charset=utf-8><title>Title</title><style>p {}</style><noframes>Old</noframes>"
    article = "<article><h1>Soup</h1><p>First part, of the text.<p>Second part, as long as it takes.</article>"
    want = "Soup First part, of the text. Second part, as long as it takes."
    for start in (head, f"<html>{head}", f"<head>{head}", f"{head}</head>", f"{head}<body>", f"{head}</head><body>"):
        assert extract([f"{start}\n{article}</body></html>"]) == [want]
    assert extract(["<head><title>T</title><p>Text", "<head><title>T</title>\nText", "<head><title>T</title><svg><text>x</text></svg>Text"]) == ["Text"] * 3


def test_main_text_holds_formulas():
    page = "<body><article><p>The area is <math><mi>a</mi><mo>=</mo><mn>2</mn></math>, as one can see.</p></article></body>"
    assert html.trained().extract([page]) == ["The area is a=2, as one can see."]


@pytest.mark.parametrize("part", [
    "class='nav'", "class='navbar'", "class='topnav'", "class='main-menu'", "class='breadcrumb'", "id='disqus_thread'", "id='respond'", "class='usercomments'"])
def test_menus_and_comments_inside_an_article_are_left_out(part):
    story = "The river rose by two metres over night, and the old bridge was closed. Nobody was hurt. " * 4
    other = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>" if "nav" in part or "menu" in part or "bread" in part else "<p>Great read, thanks.</p><p>I was there too.</p>"
    page = f"<html><body><article><h1>Flood</h1><div {part}>{other}</div><p>{story}</p><p>{story}</p></article></body></html>"
    assert html.trained().extract([page]) == [" ".join(["Flood", story.strip(), story.strip()])]


@pytest.mark.parametrize("end", ["<!-- <p>never shown</p>", "<!-- a <b>b</b>", "<div class='x", "</di", "<!doctype", "<?php echo 1"])
def test_what_is_unclosed_at_the_end_of_a_page_is_no_text(end):
    assert html.trained().extract([f"<article><p>Shown, as it is text.</p>{end}"]) == ["Shown, as it is text."]
    assert html.trained().extract(["<article><p>1 < 2 and a &lt;"]) == ["1 < 2 and a <"]


@pytest.mark.parametrize("start, end", [("<div>", "</p>"), ("<svg>", "</object>"), ("<div>", "</section>")])
def test_stray_end_tags_need_no_search(start, end):
    def steps(n: int) -> int:
        seen = 0

        def count(frame, event, arg):
            nonlocal seen
            seen += event == "line"
            return count if frame.f_code.co_filename == html.__file__ else None

        before = sys.gettrace()
        sys.settrace(count)
        try:
            html.Page.of(start * n + end * n)
        finally:
            sys.settrace(before)
        return seen

    assert steps(400) < 2.2 * steps(200)


def test_choices_are_the_most_likely_ones():
    rng = random.Random(12)
    for _ in range(60):
        parent = [-1] + [rng.randrange(i) for i in range(1, rng.randint(2, 8))]
        odds = [rng.uniform(-3, 3) for _ in parent]

        def fits(choice):
            """No element is main text again below one that was cut out of it."""
            left = []  # whether main text has ended above or at each element
            for i, up in enumerate(parent):
                ended = up >= 0 and (left[up] or choice[up] and not choice[i])
                if ended and choice[i]:
                    return False
                left.append(ended)
            return True

        def likelihood(choice):
            return -sum(math.log1p(math.exp(-o if c else o)) for c, o in zip(choice, odds))

        best = max(filter(fits, product((False, True), repeat=len(parent))), key=likelihood)
        assert html.consistent(parent, html.np.array(odds)) == list(best)


def test_choices_never_contradict():
    rng = random.Random(4)
    for _ in range(200):
        parent = [-1] + [rng.randrange(i) for i in range(1, 30)]
        chosen = html.consistent(parent, html.np.array([rng.uniform(-3, 3) for _ in parent]))
        for i in range(30):
            path = []
            while i >= 0:
                path.append(chosen[i])
                i = parent[i]
            assert len(re.findall("1+", "".join(str(int(c)) for c in path))) <= 1


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    long = "".join(random.Random(1).choices("abcé\r\n ", k=150_000))
    texts = [(1, long), (2, ""), (3, None), (5, "WARC/1.1\r\n\r\n\r\nx"), (4, "WARC/1.1\r\n\r\n\r\nx"), (6, "y" * 70_000), (7, long), (7, "other"), (None, "lost")]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", t, 1) for i, t in texts], "page_id long, url string, html string, uri int")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.archive_report(spark, str(tmp_path)).collect()
    first = {1: None, 2: None, 3: 2, 4: None, 5: 4, 6: None, None: None}
    assert len(got) == len(texts)
    digests = {(i, warc.digest((t or "").encode()), len((t or "").encode())) for i, t in texts}
    assert {(r.page_id, r.payload_digest, r.payload_bytes) for r in got} == digests
    for r in got:
        wanted = first[r.page_id] if r.page_id != 7 else (1 if r.payload_bytes > 5 else None)
        assert (r.refers_to, r.record_type) == (wanted, "response" if wanted is None else "revisit")


def test_segments_in_several_archives_are_joined_and_verified(spark, tmp_path):
    def record(kind, ident, block, **more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{ident}>", *(f"WARC-{k.replace('_', '-')}: {v}" for k, v in more.items())]
        return ("WARC/1.0\r\n" + "\r\n".join(lines) + f"\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    body = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x=1\r\nhello\r\n6\r\n world\r\n0\r\nTrailer: 1\r\n\r\n"
    one = record("response", "a", body[:60], Segment_Number=1) + record("warcinfo", "i", b"software: x")
    two = record("continuation", "a3", body[70:], Segment_Number=3, Segment_Origin_ID="<a>", Segment_Total_Length=len(body))
    three = record("continuation", "a2", body[60:70], Segment_Number=2, Segment_Origin_ID="<a>")
    cut = record("response", "b", b"HTTP/1.1 200 OK\r\n\r\nstart", Segment_Number=1)
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(one) + gzip.compress(cut))
    (tmp_path / "2.warc").write_bytes(two)
    (tmp_path / "3.warc").write_bytes(three)
    got = {r.record_id: r.payload for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"a": b"hello world", "b": None, "i": b"software: x"}
    assert warc.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and sha1(b"").hexdigest().startswith("da39")
