from __future__ import annotations

import base64
import gzip
import hashlib
import re
from pathlib import Path

from sieveline.llm.web_archives import convert_arc, read_arc, read_warc, resolve_revisits

V1 = b"1 0 InternetArchive\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 InternetArchive\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ODD = b"caf\xe9\r\n\r\nhttp://x 1.1.1.1 19990101000000 text/html 5\n\n"  # Latin-1, line breaks and a line that looks like a header


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def opening(name: str, version: bytes) -> bytes:
    extra = b"200 - - 0 x.arc " if version is V2 else b""
    return b"filedesc://%s 0.0.0.0 19970301000000 text/plain %s%d\n%s\n" % (name.encode(), extra, len(version), version)


def old(url: str, date: str, block: bytes, kind: str = "text/html", extra: str = "") -> bytes:
    return f"{url} 10.0.0.1 {date} {kind} {extra}{len(block)}\n".encode() + block + b"\n"


def write_archives(folder: Path) -> str:
    """Two made-up archives: version 1 with odd records, version 2 cut short in its last one."""
    folder.mkdir()
    one = opening("one.arc", V1)
    one += old("http://a/with space", "19970405060708", HTTP + b"same") + old("http://b/", "1997", HTTP + ODD)
    one += b"junk\n\n" + old("dns:a", "19970405060709", b"a. 1 IN A 10.0.0.1\n", "text/dns")
    one += old("http://c/", "not-a-time", HTTP)[:-1] + old("http://d/", "19970405060710", b"HTTP/1.0 204 None")
    two = opening("two.arc", V2) + old("http://e/", "19980405060708", HTTP + b"same", extra="200 ab - 9 two.arc ")
    two += old("http://f/", "19980405060709", HTTP + b"cut off here", extra="200 cd - 99 two.arc ")[:-6]
    for name, data in (("one", one), ("two", two)):
        (folder / f"{name}.arc.gz").write_bytes(gzip.compress(data[:100]) + gzip.compress(data[100:]))
    return str(folder)


def test_reads_both_versions_by_declared_length(spark, tmp_path):
    found = {r["url"]: r for r in read_arc(spark, write_archives(tmp_path / "arc")).collect()}
    assert {u: bytes(r["payload"]) for u, r in found.items() if r["kind"] != "warcinfo"} == {
        "http://a/with space": b"same", "http://b/": ODD, "dns:a": b"a. 1 IN A 10.0.0.1\n", "http://c/": b"", "http://d/": b"", "http://e/": b"same",
        "http://f/": b"cut off",
    }
    assert [found[u]["captured_at"] for u in ("http://a/with space", "http://b/", "http://c/")] == ["1997-04-05T06:07:08Z", "1997-01-01T00:00:00Z", "1997-03-01T00:00:00Z"]
    assert {u for u, r in found.items() if r["truncated"]} == {"http://f/"}
    assert found["dns:a"]["kind"] == "resource" and found["filedesc://two.arc"]["kind"] == "warcinfo"
    assert all(r["payload_digest"] == digest(bytes(r["payload"])) for r in found.values())


def test_converted_archives_hold_each_payload_once(spark, tmp_path):
    source = write_archives(tmp_path / "arc")
    convert_arc(spark, source, str(tmp_path / "warc"))
    rows = {r["url"]: r for r in resolve_revisits(read_warc(spark, str(tmp_path / "warc"))).collect() if r["url"]}
    assert {u: r["kind"] for u, r in rows.items()} == {
        "http://a/with space": "revisit", "http://b/": "response", "dns:a": "resource", "http://c/": "revisit", "http://d/": "response",
        "http://e/": "response", "http://f/": "response",
    }
    first, last = rows["http://a/with space"], rows["http://e/"]
    assert (first["refers_to"], first["payload_bytes"], first["payload_digest"], bytes(first["payload"])) == (last["record_id"], 4, digest(b"same"), b"")
    assert bytes(rows["http://b/"]["payload"]) == ODD and rows["http://b/"]["http_headers"].encode() == HTTP
    assert len({r["record_id"] for r in rows.values()}) == len(rows)

    # Lengths fit the blocks, and two line breaks end each record.
    for file in (tmp_path / "warc").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert header.startswith(b"WARC/1.1\r\n") and data[size : size + 4] == b"\r\n\r\n"
            data = data[size + 4 :]


def test_archives_without_captures(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "none.arc.gz").write_bytes(gzip.compress(opening("none.arc", V1)))
    (tmp_path / "arc" / "empty.arc.gz").write_bytes(gzip.compress(b""))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert [r["kind"] for r in read_warc(spark, str(tmp_path / "warc")).collect()] == ["warcinfo"]
