"""Derive metadata and plain-text records from the response records of web archives (WARC).

Each response gives a ``metadata`` record (JSON with its HTTP status and headers, title and links) and a
``conversion`` record (the page's visible text). Both name the response they refer to, its address and its
payload digest, and carry digests of their own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

DERIVED = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
           "source_digest string, block_digest string, content_type string, content_length bigint, header string, block string")
# Markup that starts at a "<"; elements of the first group hide their content.
OPENING = re.compile(r"<(?:!--|(script|style|noscript|template|head)\b|/?[a-zA-Z!?])", re.I)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b", re.I)
CLOSING = re.compile(r"</(script|style|noscript|template|head)\s*+>", re.I)
TITLE, END_OF_TITLE = re.compile(r"<title\b", re.I), re.compile(r"</title", re.I)
LINK, HREF = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*+=\s*+", re.I)
ADDRESS = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
CHARSET = re.compile(r"charset=\"?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


class NextMatch:
    """First match of a pattern at or after rising places of a page; searches no stretch twice."""

    def __init__(self, pattern: re.Pattern, html: str):
        self.found = pattern.finditer(html)
        self.match = next(self.found, None)

    def at(self, place: int) -> re.Match | None:
        while self.match and self.match.start() < place:
            self.match = next(self.found, None)
        return self.match


def without_markup(html: str) -> str:
    """The page without tags and hidden parts, block elements as line breaks, in one pass from left to right.

    A comment or hidden element that is never closed counts as a single tag, and a tag never closed as text.
    """
    parts, at = [], 0
    comment_end, tag_end = NextMatch(re.compile("-->"), html), NextMatch(re.compile(">"), html)
    closings = {}
    for m in CLOSING.finditer(html):
        closings.setdefault(m[1].lower(), []).append(m.span())
    while opening := OPENING.search(html, at):
        start = opening.start()
        parts.append(html[at:start])
        closed = tag_end.at(opening.end())
        hidden = None
        if opening[0] == "<!--":
            found = comment_end.at(opening.end())
            hidden = found and found.end()
        elif opening[1] and closed:
            ends = closings.get(opening[1].lower(), [])
            place = bisect_left(ends, (closed.end(), 0))
            hidden = ends[place][1] if place < len(ends) else None
        if hidden:
            parts.append(" ")
            at = hidden
        elif closed:
            parts.append("\n" if BREAK.match(html, start) else "")
            at = closed.end()
        else:
            at = start
            break
    return "".join([*parts, html[at:]])


def visible_text(html: str) -> str:
    """Text of a page, one line per block element, blanks collapsed."""
    lines = (" ".join(line.split()) for line in unescape(without_markup(html)).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(html: str) -> str | None:
    opening = TITLE.search(html)
    start = html.find(">", opening.end()) + 1 if opening else 0
    end = END_OF_TITLE.search(html, start) if start else None
    return unescape(html[start:end.start()]).strip() if end else None


def page_links(html: str) -> list[str]:
    """Addresses of all links, in order."""
    links, at = [], 0
    tag_end, href = NextMatch(re.compile(">"), html), NextMatch(HREF, html)
    while link := LINK.search(html, at):
        at = link.end()
        closed, named = tag_end.at(at), href.at(at)
        if named and (not closed or named.start() < closed.start()):
            address = ADDRESS.match(html, named.end())
            if address:
                links.append(unescape(address[1] or address[2] or address[3] or ""))
                at = address.end()
    return links


def parse_response(block: bytes) -> tuple[str, list[list[str]], bytes]:
    """Status line, header fields in order (repeated ones too) and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *fields = head.decode("latin-1").split("\r\n")
    return status, [[p.strip() for p in f.split(":", 1)] for f in fields if ":" in f], body


def decode_body(body: bytes, fields: list[list[str]]) -> str:
    kind = next((v for k, v in fields if k.lower() == "content-type"), "")
    found = CHARSET.search(kind)
    try:
        return body.decode(found[1] if found else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def derived_record(response, kind: str, content_type: str, source_digest: str, block: str) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {response.record_id} {response.target_uri} {source_digest}')}>"
    data = block.encode("utf-8", errors="replace")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", response.record_id),
              ("WARC-Target-URI", response.target_uri), ("WARC-Date", response.warc_date), ("WARC-Block-Digest", digest(data)),
              ("Content-Type", content_type), ("Content-Length", len(data))]
    # A line break inside a value would end the field.
    header = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields if v is not None)
    return (record_id, kind, response.record_id, response.target_uri, response.warc_date, source_digest, digest(data),
            content_type, len(data), header, block)


def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in DERIVED.split(", ")]
    for batch in batches:
        rows = []
        for response in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
            status, fields, body = parse_response(bytes(response.block or b""))
            html = decode_body(body, fields)
            source = digest(body)
            facts = {"status": status, "headers": fields, "payload_digest": source,
                     "title": page_title(html), "links": page_links(html)}
            rows += [derived_record(response, "metadata", "application/json", source, json.dumps(facts, ensure_ascii=False)),
                     derived_record(response, "conversion", "text/plain; charset=utf-8", source, visible_text(html))]
        yield pd.DataFrame(rows, columns=names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records, with the columns of ``DERIVED``, per row of ``responses``.

    ``responses`` has record_id, target_uri and warc_date (strings) and block (binary, the HTTP response). A null or empty
    block gives records of an empty page, so that no response goes missing. Nulls elsewhere leave out the
    header field. Equal responses give equal records. ``header``, a line break, ``block`` and two line breaks make
    up the record as written to a file.
    """
    return responses.select("record_id", "target_uri", "warc_date", "block").mapInPandas(derive, DERIVED)
