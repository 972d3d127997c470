"""A Spark data source for WARC archives.

Reading plans one partition per archive file. Each record's headers are
parsed first; records that the pushed-down filters rule out are skipped. Files
written here state the packed length of each record, so skipping does not
unpack it. Other ``.warc`` and ``.warc.gz`` files in the folder are read too.

    warc.register(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

The payload is the whole content of a record, in archives of crawlers with the
HTTP headers before the page.

Options for reading: ``payload`` (``false`` leaves payloads packed and null).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from starforge.config import bounded_broadcast

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")

# Columns that come from a record's headers, so that filters on them need no payload.
HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")

# Smallest payload that is stored once and then referred to.
LEAST_REVISIT_BYTES = 1000

# Size at which a task starts its next archive file.
FILE_BYTES = 256_000_000

# Archives written by Spark tasks, and the lists of those whose write has ended, one for each.
WRITTEN = re.compile(r"spark-[0-9a-f]{32}\.warc\.gz")
LISTED = re.compile(r"spark-[0-9a-f]{32}\.list")

SKIP_BYTES = 1 << 20


def pack_record(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """One gzip member whose header states its own length and that of the content, so that it can be skipped."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    content = f"WARC/1.1\r\n{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush()
    size = 10 + 2 + 12 + len(packed) + 8
    extra = b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(content) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + struct.pack("<H", len(extra)) + extra + packed
            + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF))


def parse_headers(lines: list[str]) -> dict[str, str]:
    """Headers by their lower-cased names; a line that starts with a blank continues the one before."""
    headers: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def unpack_records(source: io.BufferedReader, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of each record for whose headers ``wanted`` is true."""
    start = source.read(24)
    source.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        return unpack_measured(source, wanted, with_payload)
    return unpack_any(gzip.GzipFile(fileobj=source) if start[:2] == b"\x1f\x8b" else source, wanted, with_payload)


def unpack_measured(source: io.BufferedReader, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records that state their packed length."""
    while start := source.read(24):
        size, _ = struct.unpack("<II", start[16:24])
        packed = source.read(size - 24)
        opener = zlib.decompressobj(-15)
        content = opener.decompress(packed, 2048)
        while b"\r\n\r\n" not in content:
            content += opener.decompress(opener.unconsumed_tail, 2048)
        head, _, begun = content.partition(b"\r\n\r\n")
        headers = parse_headers(head.decode().split("\r\n")[1:])
        if wanted(headers):
            payload = None
            if with_payload:
                payload = (begun + opener.decompress(opener.unconsumed_tail) + opener.flush())[:int(headers["content-length"])]
            yield headers, payload


def unpack_any(source: io.BufferedIOBase, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records one after another, as the standard has them."""
    while version := source.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        lines = []
        while (line := source.readline()).strip():
            lines.append(line.decode("utf-8", "replace").rstrip("\r\n"))
        headers = parse_headers(lines)
        left = int(headers["content-length"])
        if wanted(headers):
            payload = None
            if with_payload:
                payload, left = source.read(left), 0
                if len(payload) < int(headers["content-length"]):
                    raise EOFError("the archive ends inside a record")
            yield headers, payload
        while left:
            skipped = len(source.read(min(left, SKIP_BYTES)))
            if not skipped:
                raise EOFError("the archive ends inside a record")
            left -= skipped


def columns_of(headers: dict[str, str]) -> dict[str, str | None]:
    """The values of ``HEADER_COLUMNS``; SHA-1 digests as lower-case hexadecimal, others as they are written."""
    named = lambda name: headers[name].strip("<>") if name in headers else None
    digest = headers.get("warc-payload-digest")
    if digest and re.fullmatch("sha1:[A-Za-z2-7]{32}", digest):
        digest = base64.b32decode(digest[5:].upper()).hex()
    return {"record_id": named("warc-record-id"), "record_type": headers.get("warc-type"), "target_uri": named("warc-target-uri"),
            "refers_to": named("warc-refers-to"), "payload_digest": digest}


@dataclass
class ArchiveFile(InputPartition):
    uri: str


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, with_payload: bool):
        self.folder, self.with_payload = folder, with_payload
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute[0] in HEADER_COLUMNS:
                self.allowed.append((f.attribute[0], (f.value,)))
            elif isinstance(f, In) and f.attribute[0] in HEADER_COLUMNS:
                self.allowed.append((f.attribute[0], tuple(f.value)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = fs.FileSystem.from_uri(self.folder)
        held = [f.base_name for f in files.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File]
        names = [name for name in held if name.endswith((".warc", ".warc.gz")) and not WRITTEN.fullmatch(name)]
        for name in filter(LISTED.fullmatch, held):
            with files.open_input_stream(posixpath.join(root, name)) as source:
                names += source.read().decode().split()
        return [ArchiveFile(name) for name in sorted(names)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.uri:
            return
        files, root = fs.FileSystem.from_uri(self.folder)

        def wanted(headers: dict[str, str]) -> bool:
            held = columns_of(headers)
            return all(held[column] in values for column, values in self.allowed)

        with files.open_input_file(posixpath.join(root, partition.uri)) as source:
            for headers, payload in unpack_records(io.BufferedReader(source, 1 << 20), wanted, self.with_payload):
                size = headers.get("x-payload-length", headers["content-length"])
                yield (*columns_of(headers).values(), int(size), payload)


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records to files of new names; only files listed at the end count."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = fs.FileSystem.from_uri(self.folder)
        files.create_dir(root)
        names: list[str] = []
        out = None
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for row in range(batch.num_rows):
                record = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"spark-{uuid.uuid4().hex}.warc.gz")
                    # Records are packed already; by the name, Arrow would pack the file once more.
                    out = files.open_output_stream(posixpath.join(root, names[-1]), compression=None)
                out.write(self.record(record, date))
        if out is not None:
            out.close()
        return WrittenFiles(names)

    @staticmethod
    def record(row: dict, date: str) -> bytes:
        payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        headers = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date),
                   ("WARC-Payload-Digest", f"sha1:{digest}")]
        if row["target_uri"]:
            headers.append(("WARC-Target-URI", "".join(row["target_uri"].split())))
        if revisit:
            headers += [("WARC-Refers-To", f"<{row['refers_to']}>"), ("X-Payload-Length", str(len(payload))),
                        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        return pack_record(headers, b"" if revisit else payload)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.folder)
        files.create_dir(root)
        with files.open_output_stream(posixpath.join(root, f"spark-{uuid.uuid4().hex}.list")) as out:
            out.write("\n".join(name for m in messages if m for name in m.names).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to a session and lets Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Writes one record per page; equal payloads of ``LEAST_REVISIT_BYTES`` or more are stored once.

    Takes ``page_id`` (unique), ``url`` and ``html`` and ignores other
    columns. The page with the largest ``page_id`` holds the payload, as a
    response, and the others refer to it. A null page is an empty payload, a
    null url leaves out the target; blanks in a url are dropped.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = (pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
               .select("page_id", F.sha2(payload, 256).alias("digest")))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(latest, "digest").where("page_id <> latest").select("page_id", "latest").distinct()
    urn = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    (pages.join(bounded_broadcast(revisits), "page_id", "left")
     .select(urn(F.col("page_id")).alias("record_id"),
             F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
             F.col("url").alias("target_uri"), urn(F.col("latest")).alias("refers_to"),
             F.lit(None).cast("string").alias("payload_digest"), F.lit(None).cast("long").alias("payload_bytes"),
             payload.alias("payload"))
     .write.format("warc").mode("append").save(folder))
