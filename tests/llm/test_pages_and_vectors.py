"""Web pages, archives and vector search on small made-up rows."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from cardflow.llm import html_text, topk, warc
from cardflow.session import new_run_dir

PAGES = {
    "": "",
    "<p>a &amp; b&nbsp;c<p>d": None,  # too short to be told from a menu; only needs to be read
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>Head</h1>"
    "<p>One <b>bold</b>\n word &lt;3<p>Two<script>var a='<p>no</p>'</script></article><footer>&copy; 2020</footer>": "Head\nOne bold word <3\nTwo",
    "<body><header><h2>Site</h2></header><div class='cookie-notice'>We use cookies</div><main><p>Text here.</p>"
    "<aside>Also read</aside><form>Name <input></form><p>More</p><section id=comments><p>First!</p></section></main>": "Text here.\nMore",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    if PAGES[html] is None:
        assert [b.text for b in html_text.read_blocks(html)] == ["a & b c", "d"]
    else:
        assert html_text.main_text(html) == PAGES[html]


def test_text_without_an_article_element():
    prose = "Long enough to be prose, this block of a page has some thirty words and no link at all, which is how running text differs from the entries of a menu or a list of pages."
    html = "<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><a href=3>Three</a></div>" + f"<div>{prose}</div>" * 3
    assert html_text.main_text(html) == "\n".join([prose] * 3)


PROSE = "This block of an article has some thirty words and no link at all, so that nothing but the name of a part around it could tell it from the running text of a page."


@pytest.mark.parametrize(
    "opening",
    ["<body class='single has-sidebar'>", "<body class=sidebar>", "<body><div class='elementor-widget x'>", "<body><main id=share>", "<body><article class=widget>"],
)
def test_names_of_the_page_do_not_hide_its_text(opening):
    html = f"{opening}<p>{PROSE}</p><p>{PROSE}</p><div class='related-posts'>{PROSE}</div><div class='cookie-notice site-footer'>{PROSE}</div>"
    assert html_text.main_text(html) == f"{PROSE}\n{PROSE}"


def test_long_texts_overrule_the_name_of_their_part():
    long = " ".join([PROSE] * 6)
    html = f"<div class=widget><p>{long}</p><p>{long}</p></div><div class=widget>{PROSE}</div>"
    assert html_text.main_text(html) == f"{long}\n{long}"


@pytest.mark.parametrize(
    "part",
    ["<footer>", "<form>", "<aside>", "<nav>", "<div class=comments>", "<div class=user-comments>", "<div id=comments-section>", "<div class=ad-slot>",
     "<div class='x page-sidebar'>", "<div class=sidebar-left>", "<section class=newsletter_signup>"],
)
def test_long_texts_of_other_parts_stay_out(part):
    long, end = " ".join([PROSE] * 6), part[1:].split()[0].strip(">")
    html = f"<body><div><h1>Head</h1><p>{PROSE}</p><p>{PROSE}</p></div>{part}<p>{long}</p><p>{PROSE}</p><p>{long}</p></{end}></body>"
    assert html_text.main_text(html) == f"Head\n{PROSE}\n{PROSE}"


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>T</title><meta x><article><p>{PROSE}<p>{PROSE}</article>",  # optional tags left out
        f"<article><p>{PROSE}</p><button>Share<p>{PROSE}</p></article>",  # a button that is never closed
        f"<div class='content-sidebar-wrap'><div class=entry><p>{PROSE}</p><p>{PROSE}</p></div></div>",
        f"<div class=sidebar><main><p>{PROSE}</p><p>{PROSE}</p></main></div>",
    ],
)
def test_whole_articles_come_through(html):
    assert html_text.main_text(html) == f"{PROSE}\n{PROSE}"


def test_pages_table(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, list(PAGES)[2], "z")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [(r.page_id, r.n_chars) for r in sorted(found)] == [(1, 0), (2, 0), (3, 25)]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_archives_hold_what_was_written(spark):
    payloads = [f"<p>page {i % 7}</p>" * 50 for i in range(40)] + [None, "", "ü\r\n\r\nWARC/1.1"]
    rows = [(i, f"http://example.org/ä b\r\n{i}" if i % 3 else None, p, "x") for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    archives = warc.write_archives(pages, new_run_dir(spark, "archives"), "2020-01-01T00:00:00Z")
    found = {int(r.record_id[10:-1]): r for r in warc.read_archives(archives).collect()}
    assert set(found) == set(range(len(payloads)))
    first: dict = {}
    for i, payload in enumerate(payloads):
        data, r = (payload or "").encode(), found[i]
        origin = first.setdefault(data, i)
        assert (r.error, r.payload_bytes, r.payload_digest) == (None, len(data), warc.digest(data))
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", f"<urn:page:{origin}>"))
        assert origin != i or r.payload == data
    empty = warc.write_archives(pages.limit(0), new_run_dir(spark, "archives"), "2020-01-01T00:00:00Z")
    assert warc.read_archives(empty).count() == 0


def test_archives_of_repeated_and_missing_ids(spark):
    rows = [(3, "A"), (5, "A"), (5, "B"), (5, "A"), (None, "A"), (None, "C")]
    pages = spark.createDataFrame([(i, None, p) for i, p in rows], "page_id long, url string, html string")
    archives = warc.write_archives(pages, new_run_dir(spark, "archives"), "2020-01-01T00:00:00Z")
    found = sorted((r.record_id[10:-1], r.payload_digest, r.refers_to or "") for r in warc.read_archives(archives).collect())
    a, b, c = (warc.digest(x) for x in (b"A", b"B", b"C"))
    first = "<urn:page:3>"
    assert found == sorted([("3", a, ""), ("5", a, first), ("5", b, ""), ("5", a, first), ("", a, ""), ("", c, "")])


def test_damaged_records_are_reported():
    """The archive is damaged on purpose."""
    import zstandard

    record = warc.record(1, "http://a", b"payload", None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["error"] is None
    damage = {b"payload\r": "wrong payload digest", b"Content-Length: 7": "wrong payload length", b"WARC/1.1": "malformed header"}
    changed = {b"payload\r": b"pay1oad\r", b"Content-Length: 7": b"Content-Length: 8", b"WARC/1.1": b"WORC/1.1"}
    for part, error in damage.items():
        assert warc.parse_record(record.replace(part, changed[part]))["error"] == error
    assert warc.parse_record(record[:-1])["error"] == "wrong block length"
    frames = zstandard.compress(record) * 2
    assert [r["error"] for r in warc.read_records(io.BytesIO(frames))] == [None, None]
    assert [r["error"] is None for r in warc.read_records(io.BytesIO(frames[:-5]))] == [True, False]


def test_nearest_vectors_equal_brute_force(spark):
    import random

    rng = random.Random(1)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)], "q") for i in range(300)]
    rows += [(i, [0.5] * 6, "q") for i in range(300, 420)] + [(420, None, "q"), (421, [0.1, None], "q"), (422, [float("nan")] * 6, "q"), (450, [0.0] * 6, "q")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = topk.top_k(table, F.col("vec_id") % 50 == 0, block_vectors=64, block_queries=4).collect()
    import numpy as np

    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows if i not in (420, 421, 422)}
    expected = []
    for i in (x for x in whole if x % 50 == 0):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
