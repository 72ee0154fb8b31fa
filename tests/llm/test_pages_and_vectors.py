"""Page text, archives and neighbour search on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest

from txrisk.llm import html_text, neighbors, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu here</a></li></ul></nav><div class="ad">Buy this now today please</div>
<article><h1>Short  title &amp; more</h1><p>First <b>bold</b> paragraph
with words enough.<p>Second&nbsp;one.</p><form>Your mail</form></article>
<div id="comments"><p>A reader says a lot of things here, more than the article does, at length.</p></div>
<footer>&copy; someone</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a", PAGE), (2, "http://b", PAGE), (3, None, None), (4, "http://d", ""), (5, "x", "plain words"), (None, "n", "no id"), (7, "u", "<div" * 50), (8, "v", "<p>é " * 30_000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_main_text_is_the_article(pages):
    found = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    assert found[1].text == "Short title & more\nFirst bold paragraph with words enough.\nSecond one."
    assert found[1].n_chars == len(found[1].text)
    assert found[3].text == found[4].text == "" and found[5].text == "plain words" and found[8].n_chars == 59_999
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("around", ["article", "main"])
def test_main_text_keeps_short_parts_of_the_article(around):
    weights = {"": 0.8, "p": -0.1, "h1": -0.1, "div": -8.2, "section": -8.2, "nav": -8.2}
    body = "many words of a long text " * 10
    page = f"<body><div>Other things</div><{around}><h1>A title</h1><div><p>{body}</div><section>Short end</section><section><div>Last</div></section></{around}><div>More</div></body>"
    assert html_text.main_text(page, weights) == f"A title\n{body.strip()}\nShort end\nLast"


def test_main_text_without_labelled_pages(spark):
    text = "Many words of a long text. " * 10
    page = f"<html><body><div>Log in</div><div><h1>A title</h1><p>{text}</p><p>The end</p></div><div>All rights reserved</div></body></html>"
    pages = spark.createDataFrame([(1, page), (2, "<html></html>"), (3, "<div> </div>")], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: f"A title\n{text.strip()}\nThe end", 2: "", 3: ""}
    assert html_text.main_text("<html></html>", {"": 1.0, "html": 1.0}) == ""


@pytest.mark.parametrize("broken", ["<a ", "<!x ", '<a "', "<a '", "</script ", "<svg ", "<p><div ", '<p class="x" '])
def test_pages_of_unclosed_tags_take_little_time(broken):
    started = time.monotonic()
    html_text.main_text(broken * (1_000_000 // len(broken)), html_text.FIXED_WEIGHTS)
    assert time.monotonic() - started < 10


def test_parts_of_an_article_are_told_from_what_surrounds_it():
    text = "Many words of a long text. " * 10
    weights = html_text.FIXED_WEIGHTS
    article = f"""<article><div class="entry-header"><h1>A title</h1></div><svg/><p class="notice">Please note<p>{text}</p>
        <h2 id="related-work">Related work</h2><p>{text}</p><div class="share">Send this on</div></article>"""
    assert html_text.main_text(f"<body><div class='header'>Top</div>{article}</body>", weights).split("\n") == ["A title", text.strip(), "Related work", text.strip()]
    flat = f"<body><div>Log in</div><h1>A title</h1><p>{text}</p><div>All rights reserved</div></body>"
    assert html_text.main_text(flat, weights) == f"A title\n{text.strip()}"


def test_weights_are_learned_from_marked_articles(spark):
    pages = spark.createDataFrame([(i, f"<body><div>Log in</div><article><p>{'some words here ' * 9}</p></article></body>") for i in range(5)], "page_id long, html string")
    weights = html_text.learn_weights(pages)
    assert weights[""] > 0 > weights["div"] and weights["p"] < 0
    assert html_text.learn_weights(pages.limit(0)) == html_text.FIXED_WEIGHTS


def test_archives_give_back_what_was_written(spark, pages):
    index = warc.write_archives(pages, warc.archive_folder(spark))
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    for row in pages.collect():
        payload, got = (row.html or "").encode(), found[row.page_id]
        assert (got.payload_bytes, got.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert got.record_type == ("revisit" if row.page_id in (1, 3) else "response")
        assert got.body == (b"" if got.record_type == "revisit" else payload)
    assert (found[1].refers_to, found[2].refers_to, found[3].refers_to) == (2, None, 4)
    place = index.where("page_id = 2").first()
    reader = warc.BundleReader(place.bundle)
    assert reader.record(place.frame, place.start, place.length)[1] == PAGE.encode()
    block = warc.record(1, "http://a", b"<p>x", None, False, "2024-01-01T00:00:00Z")
    assert b"Content-Type: application/http;msgtype=response\r\nContent-Length: 82\r\n\r\nHTTP/1.1 200 OK\r\n" in block and block.endswith(b"\r\n\r\n<p>x\r\n\r\n")
    assert b"WARC-Profile: http" in warc.record(1, "http://a", b"<p>x", 2, True, "2024-01-01T00:00:00Z")
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.archive_folder(spark))).count() == 0


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] + [1.0] * 23), (None, [1.0] * 24)]
    found = neighbors.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    by_query: dict[int, list] = {}
    for r in found:
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12)
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for query, ranked in by_query.items():
        best = [i for i in np.argsort(-(vectors @ vectors[query]), kind="stable") if i != query][:20]
        hits += len(set(best) & {i for _, i in ranked})
        assert sorted(n for n, _ in ranked) == list(range(1, 21))
    assert len(by_query) == 75 and hits / (75 * 20) >= 0.9
    exact = neighbors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=100, k=5, probes=None).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in exact] == [int(i) for q in range(0, 1500, 100) for i in [i for i in np.argsort(-(vectors @ vectors[q]), kind="stable") if i != q][:5]]
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>")
    assert neighbors.nearest(few).count() == 4 and neighbors.nearest(few.limit(0)).count() == 0
