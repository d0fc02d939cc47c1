"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file begins with a version block whose last line names the fields of
every header line: five in version 1, ten in version 2. Each record is one
such line and as many bytes as it declares. The converter gives each capture
what WARC asks for and ARC lacks: a record identifier, an ISO timestamp, a
type and digests. Of captures with the same payload the earliest is a
response; later ones become revisits that refer to it and hold no payload.
Repeated captures are records of their own: all but one are revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
_FIELDS = {"URL": "uri", "IP-address": "ip", "Archive-date": "date", "Content-type": "mime", "Archive-length": "length"}
_CAPTURE = "uri string, ip string, date string, mime string, http binary, payload binary, digest string, record_id string"
_RECORD = "record_id string, type string, uri string, date string, digest string, refers_to string, http binary, payload binary"


def _content(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; other content has no header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def sha1_digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_arc(data: bytes) -> Iterator[dict[str, str | bytes]]:
    """The captures of one ARC file, in order.

    Raises ``ValueError`` where a header line does not fit the file's version
    or the declared length passes the end of the file.
    """
    data, at, names = _content(data), 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").strip()
        if not line:  # records are set apart by blank lines
            at = end + 1
            continue
        fields = line.split(" ")
        if not fields[-1].isdigit() or (names and len(fields) != len(names)):
            raise ValueError(f"not an ARC header line: {line[:200]}")
        start, stop = end + 1, end + 1 + int(fields[-1])
        if stop > len(data):
            raise ValueError(f"an ARC record ends early: {line[:200]}")
        at = stop
        if names is None:
            names = data[start:stop].decode("utf-8", "replace").strip().split("\n")[1].split(" ")
            if fields[0].startswith("filedesc:"):
                continue
        found = {_FIELDS[n]: v for n, v in zip(names, fields, strict=True) if n in _FIELDS}
        yield found | {"block": data[start:stop], "offset": end + 1}


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _files(spark: SparkSession, folder: str, parse, kind: str) -> DataFrame:
    """Records of all archives in a folder; each file is read whole by one task."""
    schema = pa.schema([(c, pa.binary() if t == "binary" else pa.string()) for c, t in (x.split() for x in kind.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                yield from _batched(parse(data.as_py(), path.as_py()), schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, kind)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the ARC files in ``folder``, plain or gzipped.

    The date is in ISO form. ``record_id`` is derived from the place in the
    archives, the address and the date, so it is unique, and converting a file
    again gives the same identifiers.
    """

    def parse(data: bytes, path: str) -> Iterator[dict]:
        for found in parse_arc(data):
            http, payload = _split_http(found.pop("block"))
            place = f"{path}:{found.pop('offset')}"
            d, digest = found["date"].ljust(14, "0"), sha1_digest(payload)
            date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
            name = uuid.uuid5(uuid.NAMESPACE_URL, f"{place} {found['uri']} {date}")
            yield {**found, "date": date, "http": http, "payload": payload, "digest": digest, "record_id": f"<urn:uuid:{name}>"}

    return _files(spark, folder, parse, _CAPTURE)


def convert(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Write the captures of all ARC files as gzipped WARC files."""
    captures = read_arc(spark, arc_folder)
    # The earliest capture of each payload; the minimum combines before the shuffle.
    first = captures.groupBy("digest").agg(F.min(F.struct("date", "uri", "record_id")).alias("first"))
    records = captures.join(first, "digest")
    revisit = F.col("record_id") != F.col("first.record_id")
    plain = F.length("http") == 0
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(plain, "resource").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.col("first.record_id")),
                line("WARC-Refers-To-Target-URI", F.col("first.uri")),
                line("WARC-Refers-To-Date", F.col("first.date")),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(plain, F.col("mime")).otherwise("application/http; msgtype=response")),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two line ends close a record; the text writer puts them after each value.
    value = F.concat(header.cast("binary"), block).cast("string")
    records.select(value.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(warc_folder)


def parse_warc(data: bytes) -> Iterator[dict[str, str | bytes | None]]:
    """The records of one WARC file, by their declared lengths."""
    data, at = _content(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        named = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
        start, stop = end + 4, end + 4 + int(named["Content-Length"])
        if stop > len(data):
            raise ValueError(f"a WARC record ends early: {named['WARC-Record-ID']}")
        http, payload = _split_http(data[start:stop])
        at = stop
        yield {
            "record_id": named["WARC-Record-ID"],
            "type": named["WARC-Type"],
            "uri": named.get("WARC-Target-URI"),
            "date": named["WARC-Date"],
            "digest": named.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
            "refers_to": named.get("WARC-Refers-To"),
            "http": http,
            "payload": payload,
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``, plain or gzipped.

    ``digest`` is that of the full payload, also for revisits, whose own
    ``payload`` is empty; ``refers_to`` is the record that holds it.
    """
    return _files(spark, folder, lambda data, _: parse_warc(data), _RECORD)


def with_response(records: DataFrame, column: str) -> DataFrame:
    """Add ``response``: for revisits, ``column`` of the record that holds the
    payload; null for all others, and where that record is not among them."""
    # Records that refer to nothing meet themselves, so no key holds them all.
    held = records.where(F.col("refers_to").isNull()).select(F.col("record_id").alias("held_by"), F.col(column).alias("response"))
    joined = records.withColumn("held_by", F.coalesce("refers_to", "record_id")).join(held, "held_by", "left")
    return joined.withColumn("response", F.when(F.col("refers_to").isNotNull(), F.col("response"))).drop("held_by")
