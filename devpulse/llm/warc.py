"""Write web pages as Zstandard-compressed WARC archives and read them back.

An archive starts with a skippable frame that holds its compression dictionary.
One frame per record follows, so records can be read one by one.  Archives are files
in a folder that every executor mounts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.common import mounted_dir, read, saved

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32768
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 64 << 20
REVISIT_FROM_BYTES = 1000
RECORD = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


class BadRecord(ValueError):
    """A record that is cut off or disagrees with its own headers."""


def record_id(page_id: int | None) -> str:
    """The page's id as a URN; a page without one gets a random URN."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % (1 << 128))).urn}>"


def page_of(urn: str) -> int | None:
    """The 64-bit page id that a URN stands for; random URNs stand for none."""
    number = uuid.UUID(urn.strip("<>")).int
    signed = number - (1 << 128) if number >> 127 else number
    return signed if -(1 << 63) <= signed < 1 << 63 else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response, or a revisit that keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the pages carry no crawl time
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\s%\x00-\x1f\x7f-\x9f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: {record_id(refers_to)}")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(data: bytes) -> tuple:
    """Validate a record's version, lengths and digest; return it in the order of ``RECORD``."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise BadRecord("no WARC header")
    fields = headers(head)
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise BadRecord(f"{fields['warc-record-id']}: its block isn't {size} bytes long")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(headers(http)["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    if not gap or (payload if revisit else len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise BadRecord(f"{fields['warc-record-id']}: its payload differs from its headers")
    refers_to = page_of(fields["warc-refers-to"]) if revisit else None
    url = unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None
    return page_of(fields["warc-record-id"]), fields["warc-type"], refers_to, url, length, digest, None if revisit else payload


def make_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on an archive's first records; too few of them serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:4096] for r in records])
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES])


class ArchiveWriter:
    """One archive file; it gets its final name only when it is complete."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.waiting: list[bytes] = []
        self.records = self.bytes = 0
        self.file = None

    def add(self, record: bytes) -> None:
        self.waiting.append(record)
        self.records += 1
        self.bytes += len(record)
        if self.file or self.bytes >= SAMPLE_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.file is None:
            os.makedirs(os.path.dirname(self.path), exist_ok=True)
            self.file = open(self.path + ".part", "xb")
            known = make_dictionary(self.waiting)
            content = known.as_bytes()
            self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            self.packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        for record in self.waiting:
            self.file.write(self.packer.compress(record))
        self.waiting = []

    def close(self) -> None:
        self.flush()
        self.file.close()
        os.replace(self.path + ".part", self.path)


def read_archive(path: str) -> Iterator[tuple]:
    """The validated records of one archive, one at a time."""
    with open(path, "rb") as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise BadRecord(f"{path} doesn't start with a dictionary")
        content = file.read(size)
        if content.startswith(ZSTD_FRAME):
            content = zstandard.ZstdDecompressor().decompress(content)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        data = file.read(1 << 20)
        while data:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise BadRecord(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(1 << 20)
            yield decode_record(b"".join(parts))
            data = data or file.read(1 << 20)


def digest_of(html: str) -> Column:
    return F.sha1(F.col(html).cast("binary"))


def find_revisits(pages: DataFrame) -> DataFrame:
    """Pages that repeat another's payload of at least 1,000 bytes: ``revisit_id, payload, refers_to``.

    ``payload`` is the payload's digest, since rows that share an id may differ in it.
    Of equal payloads the page with the largest id holds the content, in each of its
    rows; where no page has an id, all do.  Digests are counted per task before the
    shuffle, so a payload shared by very many pages costs no task more than its number
    of copies of a 40-byte digest.
    """
    large = saved(pages.where(F.octet_length("html") >= REVISIT_FROM_BYTES).select("page_id", digest_of("html").alias("payload")), "digests")
    holders = large.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    holders = saved(holders.where("pages > 1 and refers_to is not null").drop("pages"), "holders")
    pairs = large.join(holders, "payload").where("not page_id <=> refers_to")
    return saved(pairs.select(F.col("page_id").alias("revisit_id"), "payload", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``); list the archives.

    Null html counts as empty, a null url is left out, and a null ``page_id`` is read
    back as null.  Every row gets a record, repeated rows too.  A task that runs again writes new files, and only those of the
    attempt that counted are listed.
    """
    folder = mounted_dir(pages.sparkSession, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"{folder}/{TaskContext.get().partitionId():05d}"
        archive = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                payload = (html.as_py() or "").encode()
                archive = archive or ArchiveWriter(part)
                digest = hashlib.sha1(payload).hexdigest()
                archive.add(encode_record(page_id.as_py(), url.as_py(), payload, digest, refers_to.as_py()))
                if archive.bytes >= ARCHIVE_BYTES:
                    archive.close()
                    yield pa.RecordBatch.from_pydict({"archive": [archive.path], "records": [archive.records]})
                    archive = None
        if archive:
            archive.close()
            yield pa.RecordBatch.from_pydict({"archive": [archive.path], "records": [archive.records]})

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    same = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (digest_of("html") == F.col("payload"))
    rows = rows.join(find_revisits(rows), same, "left")
    return saved(rows.select("page_id", "url", "html", "refers_to").mapInArrow(run, "archive string, records long"), "manifest")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all listed ``archive`` files; an invalid record fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        for batch in batches:
            for archive in batch.column("archive"):
                rows, size = [], 0
                for record in read_archive(archive.as_py()):
                    rows.append(record if payload else (*record[:-1], None))
                    size += record[4]
                    if size >= 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in RECORD.split(", ")]
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "archive").mapInArrow(run, RECORD)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and list the records read back."""
    records = read_archives(write_archives(read(spark, folder, "pages")), payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
