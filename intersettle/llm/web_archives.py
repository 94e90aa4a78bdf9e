"""Legacy web archives (ARC files) turned into WARC files, and WARC files read.

An ARC file begins with a version block that names the fields of the header line in
front of each document. Version 1 has five fields, version 2 has ten; the last one
declares the document's length in bytes, and only this tells where the next one
begins. What an ARC file lacks for a WARC record is made from what it has: the
record id from file and offset, the date from the archive date, the record type from
the document, the digests from its bytes. Of documents with equal payloads one
becomes a response, the others revisit it.

Files are read whole by one task each, as their records can't be found from the
middle; gzip files are unpacked. WARC files are written by Spark's text sink, whose
line separator is the end of a record, so lost tasks leave no broken files behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.llm.tables import look_up, stored

#: Number of fields of a header line by version of the ARC format.
ARC_FIELDS = {b"1": 5, b"2": 10}
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = (
    "file string, offset long, url string, ip string, archive_date string, content_type string, "
    "http_headers string, payload_digest string, block_digest string, block binary"
)
WARC_SCHEMA = (
    "file string, offset long, record_id string, record_type string, url string, date string, refers_to string, "
    "http_headers string, payload_bytes long, payload_digest string, intact boolean"
)


def sha1_digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http_parts(block: bytes) -> tuple[str | None, bytes]:
    """Head and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def parse_arc(data: bytes) -> Iterator[tuple]:
    """(offset, url, ip, archive date, content type, block) of each document.

    The version block comes first, as a document of its own. A header line that
    doesn't fit its version, or a length beyond the end of the file, is an error.
    """
    at, fields = 0, 5
    while at < len(data):
        if data[at : at + 1] in b"\r\n":  # line ends between documents
            at += 1
            continue
        end = data.find(b"\n", at)
        # The address may hold spaces; the fields behind it don't.
        header = data[at : end if end >= 0 else len(data)].rstrip(b"\r").rsplit(b" ", fields - 1)
        if end < 0 or len(header) != fields or not header[-1].isdigit() or end + 1 + int(header[-1]) > len(data):
            raise ValueError(f"no ARC header at byte {at}: {data[at : at + 80]!r}")
        block = data[end + 1 : end + 1 + int(header[-1])]
        if header[0].startswith(b"filedesc:"):
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
        yield at, *(f.decode("utf-8", "replace") for f in header[:4]), block
        at = end + 1 + len(block)


def parse_warc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, named fields (names in lower case) and block of each record."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = fields.get("content-length", "")
        if end < 0 or not lines[0].startswith("WARC/") or not size.isdigit() or end + 4 + int(size) > len(data):
            raise ValueError(f"no WARC record at byte {at}: {data[at : at + 80]!r}")
        block = data[end + 4 : end + 4 + int(size)]
        yield at, fields, block
        at = end + 4 + len(block) + len(RECORD_END)


def _whole_files(spark: SparkSession, folder: str, parse, schema: str) -> DataFrame:
    """Rows that ``parse(path, bytes)`` gives for each file, about 16 MB at a time."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for i in range(len(files)):
                path, data = files.column(0)[i].as_py(), files.column(1)[i].as_py()
                if data.startswith(b"\x1f\x8b"):
                    data = gzip.decompress(data)
                rows, size = [], 0
                for n, row in parse(path, data):
                    rows.append(row)
                    size += n
                    if size > 16 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of all ARC files in a folder, version blocks included."""

    def parse(path: str, data: bytes) -> Iterator[tuple[int, tuple]]:
        for offset, url, ip, date, kind, block in parse_arc(data):
            head, payload = _http_parts(block)
            yield len(block), (path, offset, url, ip, date, kind, head, sha1_digest(payload), sha1_digest(block), block)

    return _whole_files(spark, folder, parse, ARC_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder, without their blocks.

    Payload size and digest are those of the bytes found; a revisit has the declared
    digest and no size, as its payload is in the record that it refers to.
    ``intact`` tells whether found and declared digest agree.
    """

    def parse(path: str, data: bytes) -> Iterator[tuple[int, tuple]]:
        for offset, fields, block in parse_warc(data):
            head, payload = _http_parts(block)
            declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            revisit = fields.get("warc-type") == "revisit"
            digest = declared if revisit else sha1_digest(payload)
            names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
            yield 200, (
                path, offset, *map(fields.get, names), head,
                None if revisit else len(payload), digest, declared is None or digest == declared,
            )

    return _whole_files(spark, folder, parse, WARC_SCHEMA)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def warc_records(documents: DataFrame, first_by: Column | None = None) -> DataFrame:
    """WARC records (``record_id``, ``record_type``, ``record``) of ARC documents.

    Of HTTP responses with equal payloads, empty ones included, the one with the
    smallest ``first_by`` stays a response, by default the one archived first; the
    others become revisits with their own HTTP head. Version blocks become warcinfo
    records, documents without an HTTP head resources.
    """
    key = F.sha1(F.concat_ws(":", "file", F.col("offset").cast("string")))
    parts = [F.substring(key, 1, 8), F.substring(key, 9, 4), F.concat(F.lit("5"), F.substring(key, 14, 3))]
    parts += [F.concat(F.lit("8"), F.substring(key, 18, 3)), F.substring(key, 21, 12)]
    docs = documents.withColumns(
        {
            "record_id": F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")),
            "_order": first_by if first_by is not None else F.struct("archive_date", "url", "file", "offset"),
            "_equal": F.when(F.col("http_headers").isNotNull(), F.col("payload_digest")),
        }
    )
    groups = docs.where("_equal is not null").groupBy("_equal").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("_order", "record_id")).getField("record_id").alias("value")
    ).where("n > 1")
    docs = look_up(docs, stored(groups, "payloads"), "_equal", "record_id")

    kind = (
        F.when(F.startswith("url", F.lit("filedesc:")), "warcinfo")
        .when(F.col("_equal").isNull(), "resource")
        .when(F.coalesce("value", "record_id") == F.col("record_id"), "response")
        .otherwise("revisit")
    )
    docs = docs.withColumn("record_type", kind)
    revisit, info = F.col("record_type") == "revisit", F.col("record_type") == "warcinfo"
    head = F.encode(F.concat("http_headers", F.lit("\r\n\r\n")), "ISO-8859-1")
    block = F.when(revisit, head).otherwise(F.col("block"))
    # Old files have dates of 8 to 14 digits.
    date = F.to_timestamp(F.rpad(F.col("archive_date"), 14, "0"), "yyyyMMddHHmmss")
    content_type = F.when(F.col("_equal").isNotNull(), "application/http; msgtype=response").otherwise(F.col("content_type"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.when(~info, F.col("url"))),
        _field("WARC-IP-Address", F.when(~info, F.col("ip"))),
        _field("WARC-Refers-To", F.when(revisit, F.col("value"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("WARC-Payload-Digest", F.when(~info, F.concat(F.lit("sha1:"), "payload_digest"))),
        _field("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        _field("Content-Type", content_type),
        _field("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    return docs.select("record_id", "record_type", F.concat(header.cast("binary"), block).alias("record"))


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, first_by: Column | None = None) -> None:
    """Write the documents of all ARC files of a folder as gzip WARC files into a new folder."""
    records = warc_records(read_arc(spark, arc_folder), first_by)
    records.select(F.col("record").cast("string")).write.text(warc_folder, compression="gzip", lineSep=RECORD_END)


def resolved_responses(records: DataFrame) -> DataFrame:
    """Responses and revisits of ``read_warc`` with size and ``first`` of the record referred to.

    ``first`` is the whole row of HTTP head and record id; null for responses.
    """
    web = records.where("record_type in ('response', 'revisit')")
    asked = web.where("refers_to is not null").groupBy("refers_to").agg(F.count(F.lit(1)).alias("n"))
    target = web.select(
        F.col("record_id").alias("refers_to"), F.struct("record_id", "http_headers", "payload_bytes").alias("value")
    )
    found = look_up(web, stored(asked.join(target, "refers_to"), "referred-to"), "refers_to", "record_id")
    return found.withColumn("payload_bytes", F.coalesce("payload_bytes", "value.payload_bytes")).withColumnRenamed("value", "first")
