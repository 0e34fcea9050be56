"""Records derived from archived responses. The pages are made up."""

from __future__ import annotations

import time
from html.parser import HTMLParser

import pytest

from fleetwatch.llm import warc_derivatives as wd
from fleetwatch.llm.tables import pages
from tests.conftest import data_dir

PAGE = (
    '<html lang="EN"><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<b>two</b> &lt;3</p>'
    '<script>var t="</p>";</script><!-- no <p> --><a href="/x?a=1&amp;b=2">link</a><a href=\'/x?a=1&amp;b=2\'>again</a></body></html>'
)
BLOCK = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\nx-a: 2\r\n\r\n" + PAGE
SCHEMA = "record_id string, target_uri string, date string, payload_digest string, block string, type int"


def test_records_refer_to_their_response(spark):
    source = ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "sha1:GIVEN", BLOCK, 1)
    records = wd.derive_records(spark.createDataFrame([source], SCHEMA)).collect()
    meta, text = sorted(records, key=lambda r: r.type, reverse=True)
    assert text.block == "One" + "two <3\nlinkagain"
    assert meta.block == "content-type: text/html\r\ntitle: A & B\r\nlanguage: en\r\noutlink: /x?a=1&b=2\r\n" + (
        "source-digest: sha1:GIVEN\r\nsource-header: content-type: text/html\r\nsource-header: x-a: 1, 2\r\n"
    )
    assert meta.source_headers == {"content-type": "text/html", "x-a": "1, 2"}
    for r in records:
        assert (r.refers_to, r.target_uri, r.date, r.source_digest) == source[:4]
        assert r.record_id == wd.derived_id(source[0], r.type) and r.block_digest == wd.digest(r.block.encode())


def test_written_records_have_the_length_they_name(spark):
    records = wd.derive_records(spark.createDataFrame([("<urn:uuid:1>", None, "", None, "é <b>ü</b>", 1)], SCHEMA))
    for r in wd.as_warc(records).collect():
        head, _, rest = r.record.encode().partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert rest[length:] == b"\r\n\r\n" and b"Target" not in head


def test_odd_tables(spark):
    """Nulls everywhere, repeated rows, a body without headers, and no rows."""
    rows = [(None,) * 6, (None,) * 6, ("a", "b", "c", None, "just text", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = wd.derive_records(docs).collect()
    assert len(got) == 6 and {r.block for r in got if r.type == "conversion"} == {"", "just text"}
    assert wd.derive_records(docs.limit(0)).count() == 0


def test_cells_and_definitions_stay_apart():
    page = "<table><tr><td>12</td><td>34</td></tr><tr><th>a<th>b</table><dl><dt>term<dd>meaning</dl><option>x<option>y"
    assert wd.plain_text(page) == "12 34\na b\nterm\nmeaning\nx\ny"
    assert wd.plain_text("1 < 2 and <i>3</i> > 2 <") == "1 < 2 and 3 > 2 <"


@pytest.mark.parametrize("part", ["<script>", "<!--", "<!-- >", "<title>", "<head>", "<", "<a href=", "<html lang ", "</script ", "&", "<a href='"])
def test_a_megabyte_of_unclosed_tags_takes_no_time(part):
    page = part * (1_000_000 // len(part))
    started = time.process_time()
    wd.plain_text(page), wd.page_metadata(page, {}, "")
    wd.plain_text(page + ">"), wd.page_metadata(page + ">", {}, "")
    assert time.process_time() - started < 4


class _Reader(HTMLParser):
    """The words and links of a page as Python's own parser sees them."""

    def __init__(self, page: str):
        super().__init__()
        self.words, self.links, self.inside = "", [], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.words += " " if tag not in ("a", "b", "i", "em", "span", "strong") else ""
        if tag in ("script", "style", "noscript", "template", "head"):
            self.inside.append(tag)
        if tag == "a":
            self.links += [value for name, value in attrs if name == "href"]

    def handle_endtag(self, tag):
        self.words += " " if tag not in ("a", "b", "i", "em", "span", "strong") else ""
        if self.inside and self.inside[-1] == tag:
            self.inside.pop()

    def handle_data(self, data):
        self.words += "" if self.inside else data


def test_stored_pages_read_as_by_a_plain_parser(spark):
    stored = [r.html for r in pages(spark, data_dir("sf0.001")).collect() if r.html]
    assert stored
    for page in stored:
        reader = _Reader(page)
        assert wd.plain_text(page).split() == reader.words.split()
        found = [line.removeprefix("outlink: ") for line in wd.page_metadata(page, {}, "").split("\r\n") if line.startswith("outlink: ")]
        assert found == list(dict.fromkeys(" ".join((link or "").split()) for link in reader.links))
