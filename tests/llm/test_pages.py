"""Web pages: main text and archives. The pages are made up for the tests."""

from __future__ import annotations

import gzip
import io

import pytest

from riskloom.llm import html_text, warc


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Caf&eacute; &amp; <b>b</b>ar\n x</p></article><footer>f</footer>", "Title Café & bar x"),
        ("<article><p>First.</p><aside>Side</aside><div class='cookie-notice'>We use <b>cookies</b></div><p>Last.<br>Line</p></article>", "First. Last. Line"),
        ("<article><p>Text <a href='x'>link only</a></p><p><a href='y'>linked</a></p></article><section id=comments><p>Great post!</p></section>", "Text link only linked"),
        ("<nav><ul><li>Menu<article><p>In an open menu</p></article>", "In an open menu"),
        ("<script>var t='</p>';</script><main><p>a &lt; b</p><!-- no --><form><p>Name</p></form></main>", "a < b"),
    ],
)
def test_main_text(html, text):
    assert html_text.extract(html) == text


def test_text_between_surge_and_dive():
    menu = "".join(f"<div><a href='/{k}'>Entry {k}</a></div>" for k in range(8))
    body = "".join(f"<p>{'Long sentence number ' * 6}{k}.</p>" for k in range(4))
    text = html_text.extract(f"<body>{menu}<div>{body}<p>Short.</p>{body}</div>{menu}</body>")
    assert text.startswith("Long sentence") and "Short." in text and "Entry" not in text


LONG = "Long sentence number " * 6 + "."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='layout has-sidebar'><article><p>Text</p></article><div class='sidebar'>Side</div></div>", "Text"),
        ("<div class='no-sidebar'><p>Text</p></div>", "Text"),
        ("<article><h2 class='section-header'>Part</h2><p>Text</p></article>", "Part Text"),
        ("<article><header class='header'><h1>Title</h1></header><p>Text</p></article>", "Title Text"),
        ("<article><pre>x = 1 <span class='hljs-comment'># one</span>\ny <span class='token comment'># two</span></pre></article>", "x = 1 # one y # two"),
        (f"<form id='search'><nav>Menu</nav><article><p>{LONG}</p></article><div class='ad'>Buy</div></form><p>Short.</p>", f"{LONG} Short."),
        (f"<div class='widget'><p>{LONG}</p><div class='comments'>Nice</div></div><footer>{LONG}</footer>", LONG),
        (f"<article><p>Text</p></article><div class='comment-list'><p>{LONG}</p></div><div id='siteFooter'>{LONG}</div>", "Text"),
        (f"<div class='widget'><div><p>{LONG}</p></div><aside><article>Next story</article></aside></div>", LONG),
    ],
)
def test_marks_of_surroundings(html, text):
    assert html_text.extract(html) == text


def test_short_lines_after_a_long_advert():
    advert = "<div class='ad'><p>Buy</p><p>this</p><p>now</p><p>or</p><p>later</p></div>"
    page = f"<div><p>{'Long sentence number ' * 6}</p>{advert}<p>Short.</br>End.</p></div>"
    assert html_text.extract(page).endswith("number Short. End.")


def test_text_beside_an_article_card():
    body = " ".join(f"{'Long sentence number ' * 6}{k}." for k in range(4))
    page = f"<body><h1>Title</h1><div><p>{body}</p><p>Short.</p></div><article><h3>Next story</h3></article></body>"
    assert html_text.extract(page).startswith(f"Title {body} Short.")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p class='ad'>Buy<p>Text</p><p>More</p>", "Text More"),
        ("<ul><li class='share'>Share<li>One<li>Two</ul><p>Text</p>", "One Two Text"),
        ("<div><ul><li>One<li class='share'>Share</ul><p>Text</p></div>", "One Text"),
        ("<dl><dt class='ad'>Buy<dd>One</dl><table><tr><td class='ad'>Buy<td>Two<tr><td class='ad'>Buy</table><p>Text", "One Two Text"),
        ("<div><p class='ad'>Buy</div>Text", "Text"),
        ("<html><head><title>T</title><script>var t='<p>';</script><body><p>Text</p></body></html>", "Text"),
        ("<head><meta charset=utf-8><title>T</title><p>Text</p>", "Text"),
        ("<div class='ad'><div>Buy</div><p>now</div><span class='ad'><span>Buy</span> now</span>Text", "Text"),
    ],
)
def test_text_after_left_out_end_tags(html, text):
    assert html_text.extract(html) == text


def test_page_table(spark):
    rows = [(1, "u", "<p>Hello</p>", "x"), (None, None, None, None)]
    out = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [tuple(r) for r in out] == [(1, "u", "Hello", 5), (None, None, "", 0)]


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/ü?q=1\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (7, "u", "a\r\n\r\nb" * 50_000)]
    rows += [rows[0], (None, "n", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    listed = warc.write_archives(pages, str(tmp_path / "w"))
    records = warc.read_archives(listed, str(tmp_path / "w")).collect()
    assert sorted(((r["page_id"], r["url"]) for r in records), key=str) == sorted(((i, u) for i, u, _ in rows), key=str)
    for r in records:
        html = next((h or "") for i, _, h in rows if i == r["page_id"]).encode()
        first = {b"": 2, "<p>é</p>".encode(): 1}.get(html, 7)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), warc.sha1_base32(html))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if r["page_id"] == first else ("revisit", first))
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == html


def test_small_payloads_can_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    listed = warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    assert {r["record_type"] for r in warc.read_archives(listed, str(tmp_path)).collect()} == {"response"}


def test_damaged_archives_are_refused():
    record = warc.encode_record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    assert warc.decode_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        warc.decode_record(record.replace(b"payload", b"pay_oad"))
    with pytest.raises(ValueError):
        warc.decode_record(record[:-5])
    packed = gzip.compress(record) * 2
    assert list(warc.members(io.BytesIO(packed), 7)) == [record, record]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(packed[:-20]), 7))


LINKS = "<ul>" + "".join(f"<li><a href='/{k}'>Link {k}</a></li>" for k in range(5)) + "</ul>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<div><h1>Title</h1><p>By Ann</p><p>2 May</p><p>Berlin</p><p>{LONG}</p></div>", f"Title By Ann 2 May Berlin {LONG}"),
        (f"<div><p>{LONG}</p><p><a href='x'>All of it was a link.</a></p><p>{LONG}</p></div>", f"{LONG} All of it was a link. {LONG}"),
        (f"<div><p>{LONG}</p>{LINKS}<p>The end.</p></div>", f"{LONG} The end."),
        (f"{LINKS}<div><h2>Title</h2><div>Ann</div><p>{LONG}</p></div>{LINKS}<p>Elsewhere</p>", f"Title Ann {LONG}"),
        (f"<body>{LINKS}<h1>Title</h1><p>{LONG}</p><p><a href='/'>Home</a></p></body>", f"Title {LONG}"),
        (f"<article><p>{LONG}</p></article><p>All rights reserved</p>", LONG),
        (f"<article><p>{LONG}</p></article><div>© 2026 Example</div>", LONG),
        (f"<div><p>{LONG}</p></div><p>Copyright 2026 Example. Alle Rechte vorbehalten.</p>", LONG),
        (f"<article><p>{LONG}</p><p>All rights reserved</p></article>", f"{LONG} All rights reserved"),
        (f"<table><tr><td>{LINKS}</td><td><p>Title</p><p>{LONG}</p>{LINKS}<p>End</p></td></tr></table>", f"Title {LONG} End"),
        (f"<div class='menu'><p>Menu</p></div><div><p>{LONG}</p><div class='ad'>Buy</div><p>End</p></div>", f"{LONG} End"),
    ],
)
def test_pages_without_an_article(html, text):
    assert html_text.extract(html) == text


def test_archives_in_object_stores(monkeypatch):
    class Stores:
        from_uri = staticmethod(lambda path: path)

    monkeypatch.setattr(warc.fs, "FileSystem", Stores)
    assert warc._filesystem("s3a://bucket/archives") == "s3://bucket/archives"
    assert warc._filesystem("gs://bucket/archives") == "gs://bucket/archives"
