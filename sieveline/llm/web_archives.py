"""Convert legacy ARC web archives to WARC, storing equal payloads once.

An ARC file starts with a version block. Each record after it is a header line, whose
fields depend on the version, and a block of the length that the line declares.
The converter derives what WARC needs and ARC lacks: record ids, ISO times, record
types and digests. Of captures with the same payload one is kept whole and the others
become revisits of it.

Spark's text source reads the files line by line, whatever their store and
compression, so a task holds one record at a time and not a file. Files must be
compressed with gzip, as published archives are: Spark cuts others at any byte.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage, with_small_side

# Header fields by the version of the file.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
BATCH_BYTES = 8 << 20
# Fast compression takes half the time and makes files an eighth larger.
ARCHIVE_FILES = {"lineSep": "\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

ARC_RECORD = (
    "record_id string, kind string, url string, ip string, captured_at string, content_type string, "
    "http_headers string, payload_bytes long, payload_digest string, truncated boolean"
)
WARC_RECORD = "record_id string, kind string, url string, captured_at string, refers_to string, http_headers string, payload_bytes long, payload_digest string"


class _Archive:
    """The lines of one file, read by line or by length."""

    def __init__(self, lines: Iterator[bytes]) -> None:
        self._lines, self._rest = lines, None

    def line(self) -> bytes | None:
        if self._rest is not None:
            line, self._rest = self._rest, None
            return line
        return next(self._lines, None)

    def block(self, size: int) -> bytes:
        """The next ``size`` bytes; fewer if the file ends before."""
        parts, have = [], -1
        while have < size and (line := self.line()) is not None:
            parts.append(line)
            have += len(line) + 1
        data = b"\n".join(parts)
        if len(data) > size:  # another header may follow without a line break
            self._rest = data[size:]
        return data[:size] if len(data) != size - 1 else data + b"\n"


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP headers, with the empty line after them, and the payload; no headers if the block is no HTTP response."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = [(at + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    end = min(ends, default=len(block))
    return block[:end], block[end:]


def iso_time(digits: str, default: str) -> str:
    """``YYYYMMDDhhmmss``, or its first part, as an ISO time; ``default`` if it is no time."""
    try:
        moment = datetime.strptime(digits[:14] + "00000101000000"[len(digits[:14]) :], "%Y%m%d%H%M%S")
    except ValueError:
        return default
    return moment.isoformat() + "Z"


def _arc_records(file: int, archive: _Archive) -> Iterator[dict]:
    """Records of one ARC file. Lines that are no header are passed over until the next one."""
    fields, began, number = ARC_FIELDS[b"1"], "1970-01-01T00:00:00Z", 0
    while (line := archive.line()) is not None:
        opens = line.startswith(b"filedesc:")
        if opens:  # the version block follows, and may set other fields for the records after it
            parts = line.rsplit(b" ", len(ARC_FIELDS[b"1"]) - 1)
            parts = parts if len(parts[0].split()) == 1 else line.rsplit(b" ", len(ARC_FIELDS[b"2"]) - 1)
        else:
            parts = line.rsplit(b" ", len(fields) - 1)
        if len(parts) < 5 or not parts[-1].strip().isdigit() or not parts[0].strip():
            continue
        block = archive.block(size := int(parts[-1]))
        if opens:
            fields = ARC_FIELDS.get(block[:1], ARC_FIELDS[b"1"])
        url, ip, date, content_type = (p.decode(errors="replace") for p in parts[:4])
        began = iso_time(date, began) if opens else began
        headers, payload = (None, block) if opens else split_http(block)
        yield {
            "record_id": f"urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{file}/{number}'.encode()).digest(), version=3)}",
            "kind": "warcinfo" if opens else "resource" if headers is None else "response",
            "url": url, "ip": ip, "captured_at": iso_time(date, began), "content_type": content_type,
            "http_headers": None if headers is None else headers.decode("latin-1"),
            "payload_bytes": len(payload), "payload_digest": sha1_digest(payload), "truncated": len(block) < size, "payload": payload,
        }
        number += 1


def _warc_records(file: int, archive: _Archive) -> Iterator[dict]:
    """Records of one WARC file; a revisit has the length and digest that it states."""
    while (line := archive.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while line := (archive.line() or b"").strip():
            name, _, value = line.partition(b":")
            named[name.lower()] = value.strip().decode()
        block = archive.block(int(named[b"content-length"]))
        kind = named[b"warc-type"]
        headers, payload = split_http(block) if kind in ("response", "revisit") else (None, block)
        yield {
            "record_id": named[b"warc-record-id"].strip("<>"), "kind": kind, "url": named.get(b"warc-target-uri"), "captured_at": named[b"warc-date"],
            "refers_to": named.get(b"warc-refers-to", "").strip("<>") or None,
            "http_headers": None if headers is None else headers.decode("latin-1"),
            "payload_bytes": None if kind == "revisit" else len(payload),
            "payload_digest": named[b"warc-payload-digest"].removeprefix("sha1:") if kind == "revisit" else sha1_digest(payload), "payload": payload,
        }


def _read(spark: SparkSession, path: str, records: Callable[[int, _Archive], Iterator[dict]], schema: str, payload: bool) -> DataFrame:
    schema += ", payload binary" if payload else ""
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for b in batches for line in zip(b.column("file").to_pylist(), b.column("line").to_pylist()))
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

        for file, own in groupby(lines, itemgetter(0)):
            for record in records(file, _Archive(line for _, line in own)):
                rows.append(record)
                size += len(record["payload"])
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()

    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.xxhash64("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("line")).mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the ARC files below ``path``.

    Times that cannot be read are those of the file. A block that the file's end cuts
    short is ``truncated``. Without ``payload`` only its length and digest are returned.
    """
    return _read(spark, path, _arc_records, ARC_RECORD, payload)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the WARC files below ``path``; lengths and digests are those of the payloads found there."""
    return _read(spark, path, _warc_records, WARC_RECORD, payload)


def _bytes(*parts: Column | str) -> Column:
    return F.concat(*[(F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts])


def convert_arc(spark: SparkSession, source: str, target: str, prefer: Column | None = None) -> None:
    """Write every record of the ARC files below ``source`` to gzipped WARC files in the new folder ``target``.

    Of responses with equal payloads, empty ones included, the one with the greatest
    ``prefer`` (an expression over the columns of ``read_arc`` but ``payload``; by default
    the latest capture) stays whole; the others become revisits without a payload. Record ids
    depend on the file's name and the record's number, so repeated runs agree.
    """
    prefer = F.col("captured_at") if prefer is None else prefer
    responses = read_arc(spark, source, payload=False).where("kind = 'response'")
    original = F.struct(prefer.alias("by"), "record_id", "url", "captured_at")
    shared = responses.groupBy("payload_digest").agg(F.max(original).alias("original"), F.count("*").alias("captures")).where("captures > 1")
    shared = cut_lineage(shared.select("payload_digest", F.lit("response").alias("kind"), "original"))
    records = with_small_side(read_arc(spark, source), shared, ["payload_digest", "kind"], "left")

    revisit = F.col("original.record_id") != F.col("record_id")
    kind = F.when(revisit, "revisit").otherwise(F.col("kind"))
    http = F.coalesce(_bytes(F.encode("http_headers", "ISO-8859-1")), _bytes(""))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    is_info = F.col("kind") == "warcinfo"
    named = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.col("captured_at"),
        "WARC-Filename": F.when(is_info, F.regexp_replace("url", "^filedesc:/*", "")),
        "WARC-Target-URI": F.when(~is_info, F.col("url")),
        "WARC-IP-Address": F.when(~is_info & (F.col("ip") != "0.0.0.0"), F.col("ip")),
        "WARC-Payload-Digest": F.when(~is_info, F.concat(F.lit("sha1:"), "payload_digest")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<"), "original.record_id", F.lit(">"))),
        "WARC-Refers-To-Target-URI": F.when(revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(revisit, F.col("original.captured_at")),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "Content-Type": F.when(F.col("kind") == "response", "application/http;msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in named.items()])
    # The writer ends each record with the last line break itself, and takes bytes as they are.
    record = _bytes(header, "\r\n\r\n", F.col("block"), "\r\n\r").cast("string")
    records.withColumn("block", block).select(record).write.options(**ARCHIVE_FILES).text(target)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisits among the rows of ``read_warc`` their payload's length, and all rows ``original``: the HTTP headers of the record they refer to."""
    revisited = cut_lineage(records.where("refers_to is not null").select("refers_to").distinct())
    found = with_small_side(records.withColumnRenamed("refers_to", "of").withColumnRenamed("record_id", "refers_to"), revisited, ["refers_to"], "left_semi")
    found = cut_lineage(found.select("refers_to", F.col("payload_bytes").alias("size"), F.col("http_headers").alias("original")))
    joined = with_small_side(records, found, ["refers_to"], "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "size")).drop("size")
