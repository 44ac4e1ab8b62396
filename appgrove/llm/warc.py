"""Writing web pages as WARC archives and reading archives back, segmented records included.

Archives are gzip files of WARC 1.1 records. A record's HTTP body is framed in chunks, and
a record longer than a segment goes on in continuation records, which may lie in any
file. A page whose payload another page already holds becomes a revisit record, which has
the HTTP header but no body. Spark's text source writes and reads the files, taking the
blank line after a record as line end, so files of any size are streamed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

_END = "\r\n\r\n"
#: What a revisit record says about the record it refers to, as the standard names it.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SEGMENT = (
    "record_id string, record_type string, record_key string, refers_to string, digest string, "
    "segment int, total_bytes bigint, block binary"
)


def _header(fields: dict[str, object]) -> bytes:
    """A record's header; missing fields are left out, line breaks in values are escaped."""
    clean = {k: str(v).replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items() if v is not None}
    return ("WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in clean.items()) + _END).encode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer coding."""
    parts = (payload[at : at + size] for at in range(0, len(payload), size))
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0" + _END.encode()


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        at = end + 4 + size


def sha1_of(field: str | None) -> str | None:
    """The SHA-1 that a digest field holds, in base 32 or hexadecimal, as lower-case hexadecimal; null for other digests."""
    method, _, value = (field or "").partition(":")
    if method.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def http_payload(body: bytes, is_chunked: bool, digest: str | None) -> bytes:
    """The payload of an HTTP body, checked against the record's digest.

    Some crawlers store a body without its chunks but keep the header field that announces
    them, others take the digest before the chunks are undone. Both are accepted.
    """
    sha1 = lambda data: hashlib.sha1(data).hexdigest()
    payload = body
    if is_chunked:
        try:
            payload = unchunked(body)
        except ValueError:
            if digest is None:
                raise
    if digest is not None and sha1(payload) != digest and (payload is body or sha1(body) != digest):
        raise ValueError("a payload differs from its digest")
    return payload


def _records(key, url, payload: bytes, digest: str, refers_to, segment_bytes: int, date: str) -> list[bytes]:
    """The record of one page and its continuations, without the blank line after each."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        block = f"{http}Transfer-Encoding: chunked{_END}".encode() + chunked(payload, 4096)
    else:
        block = f"{http}Content-Length: {len(payload)}{_END}".encode()
    origin, parts = f"<{uuid.uuid4().urn}>", range(0, len(block), segment_bytes)
    records = []
    for number, at in enumerate(parts, 1):
        part, last = block[at : at + segment_bytes], at == parts[-1]
        fields = {
            "WARC-Type": ("response" if refers_to is None else "revisit") if number == 1 else "continuation",
            "WARC-Record-ID": origin if number == 1 else f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Segment-Number": number if len(parts) > 1 else None,
            "WARC-Segment-Origin-ID": origin if number > 1 else None,
            "WARC-Segment-Total-Length": len(block) if number > 1 and last else None,
            "Content-Type": "application/http; msgtype=response" if number == 1 else None,
            "Content-Length": len(part),
        }
        if refers_to is not None and number == 1:
            fields["WARC-Profile"] = _SAME_PAYLOAD
        if number == 1:
            fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Record-Key": key, "Refers-To-Key": refers_to}
        records.append(_header(fields) + part)
    return records


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(record_key, url, payload, digest, refers_to) of pages (record_key, url, payload).

    Of pages with equal payloads of at least ``least_bytes``, that with the largest key
    keeps the payload and the others refer to it. Rows that repeat the largest key all keep it.
    """
    hashed = pages.withColumn("digest", F.sha1("payload"))
    keepers = (
        hashed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("record_key").alias("keeper"), F.count(F.lit(1)).alias("holders"))
        .where("holders > 1")
        .select("digest", "keeper")
    )
    joined = hashed.join(keepers, "digest", "left")
    return joined.select(
        "record_key", "url", "payload", "digest", F.when(~F.col("record_key").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to")
    )


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 30, least_bytes: int = 1000) -> None:
    """Write one WARC record per row of ``pages`` (record_key, url, payload) into the new folder ``path``.

    A null payload is written as an empty one, a null url or key is left out.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.arrow_udf(ArrayType(BinaryType()))
    def records(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([_records(*row, segment_bytes, date) for row in rows], pa.list_(pa.binary()))

    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    columns = [F.col(c) for c in ("record_key", "url", "payload", "digest", "refers_to")]
    written = with_revisits(pages, least_bytes).select(F.explode(records(*columns)).alias("record"))
    written.select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records out of an archive's parts between blank lines, which records may hold too."""
    names = [field.split()[0] for field in _SEGMENT.split(", ")]
    fields: dict[str, str] | None = None
    parts: list[bytes] = []
    missing = 0
    for batch in batches:
        rows = []
        for line in batch.column(0):
            part = line.as_py()
            if fields is None:
                # Of a block that ends with a line break, the blank line was found too early.
                part = part.removeprefix(b"\r\n")
                if not part:
                    continue
                version, *pairs = part.decode(errors="replace").split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError("no WARC record where one should begin")
                fields = {k.lower(): v.strip() for k, _, v in (pair.partition(":") for pair in pairs)}
                parts, missing = [], int(fields["content-length"])
                continue
            parts.append(part)
            missing -= len(part)
            if missing == 2:
                parts[-1] += b"\r\n"
            elif missing > 0:
                missing -= len(_END)
                continue
            if missing < 0:
                raise ValueError("a record is longer than its header says")
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            rows.append(
                (
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields["warc-type"],
                    fields.get("record-key"), fields.get("refers-to-key"),
                    sha1_of(fields.get("warc-payload-digest")),
                    int(number or 0), int(total) if total else None, _END.encode().join(parts),
                )
            )
            fields = None
        kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    if fields is not None:
        raise ValueError("an archive ends within a record")


def reassembled(segments: DataFrame) -> DataFrame:
    """Whole records: continuations are grouped by origin, put in order and checked for length.

    Records of one segment aren't shuffled. Fails if a segment is missing.
    """
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    names = ["record_type", "record_key", "refers_to", "digest"]
    grouped = segments.where("segment > 0").groupBy("record_id").agg(
        *(first(name) for name in names),
        F.max("total_bytes").alias("total_bytes"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    block = F.array_join(F.transform("parts", lambda x: x["block"].cast("string")), "").cast("binary")
    whole = (F.octet_length("block") == F.col("total_bytes")) & (F.get("parts", F.size("parts") - 1)["segment"] == F.size("parts"))
    joined = grouped.withColumn("block", block).withColumn(
        "block", F.when(whole, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "record_id")).cast("binary"))
    )
    return segments.where("segment = 0").select(*names, "block").unionAll(joined.select(*names, "block"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives in ``path``: record_key, record_type, refers_to, payload_bytes, payload_digest, payload.

    The payload of a response is freed of its transfer coding and checked against its
    SHA-1, if it has one. A revisit has no payload, but the length (null if its header
    lacks it) and digest of the one it refers to. Of records that hold no HTTP response,
    such as requests and notes on the crawl, the payload is the whole block.
    """
    lines = spark.read.option("lineSep", _END).text(path).select(F.col("value").cast("binary"))
    records = reassembled(lines.mapInArrow(_parsed, _SEGMENT))
    kind = pa.struct([("payload_bytes", pa.int64()), ("payload", pa.binary())])

    @F.arrow_udf("payload_bytes bigint, payload binary")
    def http(blocks: pa.Array, digests: pa.Array, types: pa.Array) -> pa.Array:
        out = []
        for block, digest, record_type in zip(blocks.to_pylist(), digests.to_pylist(), types.to_pylist(), strict=True):
            if record_type not in ("response", "revisit") or not block.startswith(b"HTTP/"):
                out.append((None, None) if record_type == "revisit" else (len(block), block))
                continue
            header, _, body = block.partition(_END.encode())
            pairs = (line.lower().partition(b":") for line in header.split(b"\r\n")[1:])
            fields = {name.strip(): value.strip() for name, _, value in pairs}
            if record_type == "revisit":
                length = fields.get(b"content-length", b"")
                out.append((int(length) if length.isdigit() else None, None))
                continue
            payload = http_payload(body, fields.get(b"transfer-encoding") == b"chunked", digest)
            out.append((len(payload), payload))
        return pa.array([{"payload_bytes": n, "payload": p} for n, p in out], kind)

    opened = records.withColumn("http", http("block", "digest", "record_type"))
    return opened.select(
        "record_key", "record_type", "refers_to", "http.payload_bytes", F.col("digest").alias("payload_digest"), "http.payload"
    )
