"""ARC files of both versions converted to WARC and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from intersettle.llm import web_archives as archives
from intersettle.session import fresh_folder

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def arc_file(version: int, documents: list[tuple[str, str, str, bytes]]) -> bytes:
    """A made-up ARC file of (url, date, content type, block)."""
    about = f"{version} 0 made-up\n{FIELDS[version]}\n".encode()
    out = f"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"
    for url, date, kind, block in documents:
        more = "200 - - 0 made-up.arc " if version == 2 else ""
        out += f"{url} 192.0.2.7 {date} {kind} {more}{len(block)}\n".encode() + block + b"\n"
    return out


def http(payload: bytes, name: str) -> bytes:
    return f"HTTP/1.0 200 OK\r\nX-Name: {name}".encode() + b"\r\n\r\n" + payload


def test_documents_keep_their_bytes_and_equal_payloads_revisit_the_first(spark):
    same, odd = "gleich é".encode(), b"\x00\xff\r\n\r\nWARC/1.1\r\n\n\n"
    folder, target = fresh_folder(spark, "arc"), fresh_folder(spark, "warc")
    files = {
        "a.arc": arc_file(1, [
            ("http://a.example/with space", "20010101000005", "text/html", http(same, "a")),
            ("dns:a.example", "20010101", "text/dns", b"20010101\na.example. IN A 192.0.2.7\n"),
            ("http://b.example/", "20010101000004", "image/gif", http(odd, "b")),
        ]),
        "b.arc.gz": gzip.compress(arc_file(2, [
            ("http://c.example/", "20010101000001", "text/html", http(same, "c")),
            ("http://d.example/", "20010101000002", "text/html", http(same, "d")),
        ])) + gzip.compress(b"http://e.example/ 192.0.2.7 20010101000003 text/html 200 - - 0 x 32\n" + http(b"", "emp")),
        "empty.arc": b"",
    }
    local = folder.removeprefix("file:")
    spark.range(1).write.parquet(folder)  # makes the folder
    for name, data in files.items():
        with open(f"{local}/{name}", "wb") as f:
            f.write(data)

    documents = archives.read_arc(spark, f"{folder}/*.arc*")
    assert documents.count() == 8
    archives.convert_arc(spark, f"{folder}/*.arc*", target)
    name = F.regexp_extract("http_headers", "X-Name: ([a-z]+)", 1)
    first = F.regexp_extract("first.http_headers", "X-Name: ([a-z]+)", 1)
    records = archives.read_warc(spark, target)
    assert records.where("not intact").count() == 0
    assert records.where("record_type = 'warcinfo'").count() == 2
    dns = records.where("record_type = 'resource'").first()
    assert (dns["url"], dns["date"]) == ("dns:a.example", "2001-01-01T00:00:00Z")
    rows = archives.resolved_responses(records).select(name.alias("name"), "record_type", first.alias("first"), "payload_bytes", "payload_digest", "url")
    got = {r["name"]: tuple(r)[1:] for r in rows.collect()}
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert got == {
        "a": ("revisit", "c", len(same), digest(same), "http://a.example/with space"),
        "b": ("response", None, len(odd), digest(odd), "http://b.example/"),
        "c": ("response", None, len(same), digest(same), "http://c.example/"),
        "d": ("revisit", "c", len(same), digest(same), "http://d.example/"),
        "emp": ("response", None, 0, digest(b""), "http://e.example/"),
    }


@pytest.mark.parametrize("data", [b"no header\n", arc_file(1, [])[:-9], arc_file(1, [("u", "2", "t", b"xy")])[:-2]])
def test_broken_files_are_errors(data):
    with pytest.raises(ValueError, match="no ARC header"):
        list(archives.parse_arc(data))
