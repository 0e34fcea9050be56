"""Deriving metadata and plain-text records from archived web responses.

Each response record of a WARC file gives a ``metadata`` and a ``conversion``
record. Both name the response they refer to and keep its target, date and
payload digest; the metadata record also keeps the server's headers, in its text too.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "payload_digest", "block")
RECORD_SCHEMA = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "source_digest string, source_headers map<string,string>, block_digest string, block string"
)

# A comment's start, or a tag with its name. Searched only up to the last ">" of a page, where each start has an end.
_TAG = re.compile(r"<(?:(!--|/?[a-z][a-z0-9]*)|[!?/])[^>]*>", re.I)
_HIDDEN = ("script", "style", "noscript", "template", "head")
_CLOSE = {"!--": re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I) for name in _HIDDEN}}
# Elements that stand on lines of their own, and table cells, which stand apart on one line.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol optgroup option p pre section select summary table tbody textarea "
    "tfoot thead title tr ul".split()
)
_CELLS = frozenset(("td", "th"))
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE_END = re.compile(r"</title", re.I)
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def digest(data: bytes) -> str:
    """A labelled digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(refers_to: str, kind: str) -> str:
    """The same id for the same response and kind in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"


def split_message(block: str) -> tuple[dict[str, str], str]:
    """An HTTP response's headers, by their names in small letters, and its body."""
    head, blank, body = block.partition("\r\n\r\n")
    if not blank or not head.startswith("HTTP/"):
        return {}, block
    headers = {}
    for line in head.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            key = name.strip().lower()
            headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return headers, body


def tags(page: str, hidden: Collection[str]) -> Iterator[tuple[int, int, str]]:
    """Start, end and name of each tag, in one pass over the page.

    A comment, or a ``hidden`` element with all that it holds, counts as one tag. One that is never
    closed hides nothing. Closing tags have a name that begins with a slash.
    """
    at, last, never_closed = 0, page.rfind(">") + 1, set()
    while found := _TAG.search(page, at, last):
        name, at = (found[1] or "").lower(), found.end()
        if (name == "!--" or name in hidden) and name not in never_closed:
            close = _CLOSE[name].search(page, found.end(1))
            if close:
                at = close.end()
            else:
                never_closed.add(name)
        yield found.start(), at, name


def plain_text(page: str) -> str:
    """What a reader sees of a page: one line per block, table cells apart."""
    parts, at = [], 0
    for start, end, name in tags(page, _HIDDEN):
        element = name.removeprefix("/")
        parts += (page[at:start], "\n" if element in _BLOCKS else " " if element in _CELLS or element in _CLOSE else "")
        at = end
    text = html.unescape("".join(parts) + page[at:])
    return _LINES.sub("\n", _BLANKS.sub(" ", text)).strip()


def page_metadata(page: str, headers: dict[str, str], payload_digest: str) -> str:
    """Title, language, links, and the response's digest and headers, as ``name: value`` lines."""
    title = language = None
    links = {}
    for start, end, name in tags(page, ("script", "style", "template")):
        if name == "title" and title is None:
            close = _TITLE_END.search(page, end)
            title = " ".join(html.unescape(page[end : close.start()]).split()) if close else ""
        elif name == "html" and language is None:
            language = _LANGUAGE.search(page, start, end)
        elif name == "a" and (link := _LINK.search(page, start, end)):
            links[" ".join(html.unescape(link[1] or link[2] or link[3] or "").split())] = True
    fields = [("content-type", headers.get("content-type", ""))]
    if title:
        fields.append(("title", title))
    if language:
        fields.append(("language", language[1].lower()))
    fields += [("outlink", link) for link in links]
    fields.append(("source-digest", payload_digest))
    fields += [("source-header", " ".join(f"{name}: {value}".split())) for name, value in headers.items()]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response, with the columns of ``RECORD_SCHEMA``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``,
    ``payload_digest`` and ``block``, the HTTP message; other columns are
    ignored. A missing digest is worked out from the body. A null block counts
    as empty and gives empty records. Repeated responses give repeated records
    with equal ids; a null record id gives records that refer to nothing.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                out = []
                for source in batch.slice(at, 200).to_pylist():
                    headers, body = split_message(source["block"] or "")
                    given = source["payload_digest"] or digest(body.encode())
                    for kind, content_type, block in (
                        ("metadata", "application/warc-fields", page_metadata(body, headers, given)),
                        ("conversion", "text/plain", plain_text(body)),
                    ):
                        out.append(
                            {
                                "record_id": derived_id(source["record_id"] or given, kind),
                                "type": kind,
                                "refers_to": source["record_id"],
                                "target_uri": source["target_uri"],
                                "date": source["date"],
                                "content_type": content_type,
                                "source_digest": given,
                                "source_headers": list(headers.items()) if kind == "metadata" else [],
                                "block_digest": digest(block.encode()),
                                "block": block,
                            }
                        )
                schema = schema or pa.schema(
                    [(n, pa.map_(pa.string(), pa.string()) if n == "source_headers" else pa.string()) for n in out[0]]
                )
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return responses.select(*RESPONSE_COLUMNS).mapInArrow(rows, RECORD_SCHEMA)


def as_warc(records: DataFrame) -> DataFrame:
    """Every record as it stands in a WARC file, in the column ``record``."""

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-Date", F.col("date")),
        field("WARC-Block-Digest", F.col("block_digest")),
        field("Content-Type", F.col("content_type")),
        field("Content-Length", F.octet_length("block").cast("string")),
    )
    return records.select(F.concat(head, F.lit("\r\n"), "block", F.lit("\r\n\r\n")).alias("record"))
