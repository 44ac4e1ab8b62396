import base64
import gzip
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from appgrove.llm import warc


def test_pages_come_back_from_archives(spark, tmp_path):
    # Invented pages: line breaks that look like record ends, bytes that aren't text, repeats.
    long = "".join(f"<p>{i}\r\n\r\nWARC/1.1\r\n</p>" for i in range(400)).encode()
    payloads = [b"", None, b"short", b"short", long, long, long + b"x", b"\xff\x00\r\n" * 999, b"\r\n\r\n" * 50, b"a" * 1000, b"a" * 1000]
    rows = [(i, None if i == 2 else f"http://a.example/{i}\n", p) for i, p in enumerate(payloads)] + [(None, None, b"no key")]
    pages = spark.createDataFrame(rows, "record_key bigint, url string, payload binary")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path, segment_bytes=500)
    found = {r.record_key: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for key, _, payload in rows:
        row = found[None if key is None else str(key)]
        assert (row.payload_bytes, row.payload_digest) == (len(payload or b""), hashlib.sha1(payload or b"").hexdigest())
        refers_to = {4: "5", 9: "10"}.get(key)
        assert (row.record_type, row.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert row.payload == (None if refers_to else payload or b"")


def test_a_missing_segment_is_an_error(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, b"x" * 5000)], "record_key bigint, url string, payload binary")
    warc.write_archives(pages, str(tmp_path / "a"), segment_bytes=500)
    lines = spark.read.option("lineSep", "\r\n\r\n").text(str(tmp_path / "a")).select(F.col("value").cast("binary"))
    segments = lines.mapInArrow(warc._parsed, warc._SEGMENT)
    assert warc.reassembled(segments).count() == 1
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassembled(segments.where("segment <> 3")).collect()


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "record_key bigint, url string, payload binary")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_other_writers_can_be_read(spark, tmp_path):
    # Invented records in the forms that crawlers write.
    def record(kind, block, **fields):
        lines = [f"WARC-Type:{kind}", f"WARC-Record-ID: <urn:{uuid.uuid4()}>", f"Content-Length: {len(block)}"]
        lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
        return gzip.compress("\r\n".join(["WARC/1.0", *lines]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    sha1 = lambda data: hashlib.sha1(data).digest()
    base32 = lambda data: "sha1:" + base64.b32encode(sha1(data)).decode()
    page, framed, chunks = b"<p>page</p>", b"HTTP/1.1 200 OK\r\nTransfer-Encoding:chunked\r\n\r\n", warc.chunked(b"<p>page</p>", 4)
    records = [
        record("warcinfo", b"software: a crawler\r\nno colon here\r\n"),
        record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        record("response", framed + chunks, WARC_Payload_Digest=base32(page)),
        record("response", framed + chunks, WARC_Payload_Digest=base32(chunks)),
        record("response", framed + page, WARC_Payload_Digest="SHA1:" + sha1(page).hex().upper()),
        record("response", b"HTTP/1.1 200 OK\r\nbroken line\r\n\r\n" + page, WARC_Payload_Digest="md5:00"),
        record("revisit", b"", WARC_Payload_Digest=base32(page)),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    found = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(r.record_type for r in found) == ["request", *["response"] * 4, "revisit", "warcinfo"]
    assert [bytes(r.payload) for r in found if r.record_type == "response"] == [page] * 4
    revisit = next(r for r in found if r.record_type == "revisit")
    assert (revisit.payload, revisit.payload_digest) == (None, sha1(page).hex())
    with pytest.raises(ValueError, match="differs from its digest"):
        warc.http_payload(page, False, sha1(chunks).hex())
