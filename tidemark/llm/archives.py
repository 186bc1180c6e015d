"""Convert ARC web archives to WARC and read WARC archives.

ARC files begin with a version block whose last line names the fields of each
record's header line: five in version 1, ten in version 2.  The last field is
the length of the body.  Converted records get the identifiers, dates, types
and digests that WARC asks for; captures whose payload was seen before become
revisit records that refer to the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize

ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
           "Filename", "Archive-length"],
}
CAPTURE = "record_id string, uri string, ip string, date string, head binary, payload binary, size long, digest string"
RECORD = ("record_id string, type string, uri string, date string, refers_to string, payload_digest string, "
          "head binary, payload binary")
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Records per written archive file.
FILE_RECORDS = 5_000
#: Payload bytes handed on at once.
BATCH_BYTES = 8_000_000


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def read_arc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of every record of an ARC file, after its version block."""
    fields = None
    while line := stream.readline():
        if not line.strip():  # records are divided by a newline
            continue
        parts = line.rstrip(b"\r\n").split(b" ")
        body = stream.read(int(parts[-1]))
        if line.startswith(b"filedesc:"):
            version = body[:1]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        if fields is None or len(parts) < len(fields):
            raise ValueError(f"bad ARC header line {line[:200]!r}")
        url = b" ".join(parts[:len(parts) - len(fields) + 1])  # old crawlers left spaces in addresses
        yield dict(zip(fields, [url.decode("utf-8", "replace"), *(p.decode() for p in parts[len(parts) - len(fields) + 1:])])), body


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload; a body without a head is all payload."""
    if body.startswith(b"HTTP/"):
        head, gap, payload = body.partition(b"\r\n\r\n")
        return head + gap, payload
    return b"", body


def _batches(rows: Iterator[tuple], schema: pa.Schema, weight: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                for fields, body in read_arc(_open(content.as_py())):
                    head, payload = split_http(body)
                    d = fields["Archive-date"]
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    digest = payload_digest(payload)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{date} {digest} {fields['URL']}")
                    yield (f"<urn:uuid:{name}>", fields["URL"], fields["IP-address"], date, head, payload,
                           len(payload), digest)

    yield from _batches(rows(), _arrow(CAPTURE), 5)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def convert_arc(spark: SparkSession, source: str, target: str, revisit_bytes: int = 0) -> None:
    """Write the captures of all ARC files in `source` as WARC files (gzip) in `target`.

    Of captures with equal payloads of at least `revisit_bytes` bytes the
    earliest (by date, then identifier) is a response; the others are revisit
    records, which keep only their HTTP head.  All smaller ones are responses.
    """
    captures = _files(spark, source).mapInArrow(_captures, CAPTURE)
    first = materialize(captures.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.min(F.struct("date", "record_id", "uri")).alias("first")), "first-captures")
    joined = captures.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False)) & (F.col("size") >= revisit_bytes)
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("uri")), ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)), ("WARC-Refers-To", F.when(revisit, F.col("first.record_id"))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.uri"))),
        ("WARC-Refers-To-Date", F.when(revisit, F.col("first.date"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    record = F.concat(F.concat(lines, F.lit("\r\n\r\n")).cast("binary"), block).cast("string")
    (joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(target))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                stream = _open(content.as_py())
                while line := stream.readline():
                    if not line.strip():
                        continue
                    if not line.startswith(b"WARC/"):
                        raise ValueError(f"not a WARC record: {line[:200]!r}")
                    fields = {}
                    while (line := stream.readline().rstrip(b"\r\n")):
                        name, _, value = line.partition(b":")
                        fields[name.decode().lower()] = value.strip().decode("utf-8", "replace")
                    head, payload = split_http(stream.read(int(fields["content-length"])))
                    yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                           fields["warc-date"], fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                           head, payload)

    yield from _batches(rows(), _arrow(RECORD), 7)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder, with HTTP head and payload apart."""
    return _files(spark, path).mapInArrow(_records, RECORD)
