"""Derive metadata and plain-text records from WARC response records."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A record ends with two line breaks; a file written with this separator holds whole records.
RECORD_END = "\r\n\r\n"
DERIVED = "kind string, record_id string, refers_to string, target_uri string, date string, source_digest string, digest string, n_bytes long, record string"

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|aside|blockquote|pre|form|dd|dt|dl|hr|body|head|html|main|figure|option)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
_LINK = re.compile(r"""<(a|area|link|img|script|iframe|form)\b[^>]*?\s(?:href|src|action)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_META = re.compile(r"""<meta\b[^>]*?\b(?:name|property)\s*=\s*["']?([^"'\s>]+)["']?[^>]*?\bcontent\s*=\s*("[^"]*"|'[^']*')""", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


class Response(NamedTuple):
    """A parsed response record; header names are in lower case, values as they came."""

    warc: dict[str, str]
    status: str
    http: dict[str, str]
    payload: bytes


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def read_response(record: bytes) -> Response | None:
    """Parse a record; None if it is no complete response."""
    head, gap, block = record.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    warc = _headers(lines[1:])
    length = warc.get("content-length", "")
    if not (gap and lines[0].startswith(b"WARC/") and warc.get("warc-type") == "response" and length.isdecimal() and len(block) >= int(length)):
        return None
    head, _, payload = block[: int(length)].partition(b"\r\n\r\n")
    status, *lines = head.split(b"\r\n")
    return Response(warc, status.decode("utf-8", "replace"), _headers(lines), payload)


def _inflated(body: bytes, bare: bool) -> bytes:
    """The body unpacked, up to where it was cut off; as it is where it was never packed. `bare` also tries deflate without a header."""
    for bits in (47, -15) if bare else (47,):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                parts.append(stream.decompress(rest))
                if bits < 0 and not stream.eof:
                    break
                rest = stream.unused_data if stream.unused_data.startswith(b"\x1f\x8b") else b""
            else:
                return b"".join(parts)
        except zlib.error:
            continue
    return body


def _is_text(body: bytes) -> bool:
    try:
        return "\0" not in body.decode()
    except UnicodeDecodeError:
        return False


def body_text(response: Response) -> str | None:
    """The payload without transfer and content coding, as text; None if it has a coding other than gzip or deflate."""
    body = response.payload
    if "chunked" in response.http.get("transfer-encoding", "").lower():
        parts, rest = [], body
        while m := re.match(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n", rest):
            size = int(m[1], 16)
            parts.append(rest[m.end() : m.end() + size])
            rest = rest[m.end() + size :] if size else b""
        body = b"".join(parts) or body
    codings = [c.strip() for c in response.http.get("content-encoding", "").lower().split(",")]
    for coding in reversed(codings):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, coding == "deflate")
        elif coding not in ("", "identity") and not _is_text(body):
            return None
    named = _CHARSET.search(response.http.get("content-type", "").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """All visible text, a line for each block."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page).replace("\n", " "))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def _facts(response: Response, page: str | None) -> dict:
    """What the metadata record says of a page, or why it could not be read."""
    headers = {"warc_headers": response.warc, "http_status": response.status, "http_headers": response.http}
    if page is None:
        return headers | {"not_converted": f"content coding {response.http['content-encoding']}"}
    title = _TITLE.search(page)
    return headers | {
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "metas": [{"name": name, "content": html.unescape(content[1:-1])} for name, content in _META.findall(page)],
        "links": [{"element": tag.lower(), "url": html.unescape(url.strip("\"'"))} for tag, url in _LINK.findall(page)],
    }


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derived(response: Response) -> Iterator[tuple]:
    source, page = response.warc.get("warc-record-id", ""), body_text(response)
    payload_digest = response.warc.get("warc-payload-digest") or sha1(response.payload)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    records = [("metadata", "application/json", json.dumps(_facts(response, page), ensure_ascii=False))]
    if page is not None:
        records.append(("conversion", "text/plain", plain_text(page)))
    for kind, content_type, text in records:
        data = text.encode("utf-8", "replace")
        digest = sha1(data)
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": source,
            "WARC-Concurrent-To": ids["conversion"] if kind == "metadata" and page is not None else None,
            "WARC-Target-URI": response.warc.get("warc-target-uri"),
            "WARC-Date": response.warc.get("warc-date"),
            "WARC-Warcinfo-ID": response.warc.get("warc-warcinfo-id"),
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
        yield kind, ids[kind], source, response.warc.get("warc-target-uri"), response.warc.get("warc-date"), payload_digest, digest, len(data), f"WARC/1.0\r\n{lines}\r\n{data.decode()}"


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64() if name == "n_bytes" else pa.string() for name in (c.split()[0] for c in DERIVED.split(", "))]
    for batch in batches:
        for begin in range(0, batch.num_rows, 200):
            part = batch.slice(begin, 200)
            at, rows = [], []
            for k, record in enumerate(part.column("record").to_pylist()):
                if record and (response := read_response(record)):
                    for row in _derived(response):
                        at.append(k)
                        rows.append(row)
            if rows:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("source").take(pa.array(at)), *columns], ["source", *(c.split()[0] for c in DERIVED.split(", "))])


def derive(responses: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Two linked records for each response: its metadata as JSON, and its page converted to plain text.

    `record` holds whole WARC records as bytes. Both derived records name the response in
    WARC-Refers-To and keep its address, date and payload digest; the metadata record names
    the conversion in WARC-Concurrent-To and holds all headers of the response. Ids follow
    from the response's id, so a repeated run writes the same records. Null or incomplete
    records, and records of other types, have no derivatives. A page in a content coding
    other than gzip or deflate has a metadata record only, which says so. `key` is passed through.
    """
    rows = responses.select(F.col(key).alias("source"), F.col(record).cast("binary").alias("record"))
    return rows.mapInArrow(_run, f"source {dict(rows.dtypes)['source']}, {DERIVED}").withColumnRenamed("source", key)


def write_records(derived: DataFrame, path: str) -> None:
    """Write the records as gzip-compressed WARC files, as many as `derived` has partitions."""
    derived.select("record").write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
