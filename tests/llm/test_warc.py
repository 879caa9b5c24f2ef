import gzip
import json
import zlib
from pathlib import Path

from edupulse.llm import warc


def response(body, http="Content-Type: text/html; charset=utf-8", **more):
    """A made-up response record."""
    block = b"HTTP/1.1 200 OK\r\n" + http.encode() + b"\r\n\r\n" + body
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2024-03-04T00:00:00Z", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in more.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block


def test_codings_are_undone():
    page = "<p>né</p>"
    chunked = b"4\r\n<p>n\r\n6;x\r\n\xc3\xa9</p>\r\n0\r\n\r\n"
    for record in (
        response(page.encode()),
        response(page.encode("latin-1"), "Content-Type: text/html; charset=iso-8859-1"),
        response(gzip.compress(page.encode()), "Content-Encoding: gzip"),
        response(page.encode(), "Content-Encoding: gzip"),
        response(chunked, "Transfer-Encoding: chunked"),
        response(zlib.compress(page.encode()), "Content-Encoding: deflate"),
        response(zlib.compress(page.encode(), wbits=-15), "Content-Encoding: deflate"),
        response(page.encode(), "Content-Encoding: deflate"),
        response(gzip.compress(b"<p>n") + gzip.compress(page.encode()[4:]), "Content-Encoding: x-gzip"),
        response(gzip.compress(page.encode())[:-8], "Content-Encoding: gzip"),
        response(page.encode(), "Content-Encoding: br"),
    ):
        assert warc.plain_text(warc.body_text(warc.read_response(record))) == "né"


def test_a_page_in_an_unknown_coding_has_metadata_only(spark):
    # made-up bytes that stand for a packed page
    frame = spark.createDataFrame([(1, response(b"\x8b\x02\x80\xff\x00<p>", "Content-Encoding: br"))], "page_id long, record binary")
    (only,) = warc.derive(frame, "page_id").collect()
    facts = json.loads(only.record.partition("\r\n\r\n")[2])
    assert only.kind == "metadata" and facts["not_converted"] == "content coding br" and "WARC-Concurrent-To" not in only.record


def test_records_are_linked_and_read_back_from_files(spark, tmp_path):
    page = '<html><head><title>A &amp; B</title><meta name="k" content="v"><script>no()</script></head><body><p>one</p><p>two <a href="/x?a=1&amp;b=2">link</a>\r\n\r\nthree</body>'
    rows = [(1, response(page.encode(), WARC_Payload_Digest="sha1:GIVEN")), (2, None), (3, b""), (4, b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 0\r\n\r\n"), (5, response(b"x")[:-1]), (6, response(b""))]
    frame = spark.createDataFrame(rows, "page_id long, record binary").selectExpr("*", "'x' source", "1 digest")
    derived = warc.derive(frame, "page_id")
    found = {(r.page_id, r.kind): r for r in derived.collect()}
    assert found.keys() == {(k, kind) for k in (1, 6) for kind in ("metadata", "conversion")}
    metadata, text = found[1, "metadata"], found[1, "conversion"]
    assert metadata.refers_to == text.refers_to == "<urn:uuid:1>" and metadata.source_digest == text.source_digest == "sha1:GIVEN"
    assert f"WARC-Concurrent-To: {text.record_id}\r\n" in metadata.record
    assert text.record.partition("\r\n\r\n")[2] == "one\ntwo link three"
    facts = json.loads(metadata.record.partition("\r\n\r\n")[2])
    assert facts["title"] == "A & B" and facts["metas"] == [{"name": "k", "content": "v"}] and facts["links"] == [{"element": "a", "url": "/x?a=1&b=2"}]
    assert facts["warc_headers"]["warc-payload-digest"] == "sha1:GIVEN" and facts["http_headers"] == {"content-type": "text/html; charset=utf-8"}

    warc.write_records(derived, str(tmp_path / "out"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in sorted(Path(tmp_path, "out").glob("*.gz")))
    seen = set()
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.0\r\n") and f"WARC-Block-Digest: {warc.sha1(rest[:length])}\r\n".encode() in head
        assert rest[length : length + 4] == b"\r\n\r\n"
        seen.add(head)
        data = rest[length + 4 :]
    assert len(seen) == 4
    assert warc.derive(frame.limit(0), "page_id").count() == 0
