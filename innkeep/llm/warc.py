"""WARC archives as a Spark data source: ``spark.read.format("warc").load(folder)``.

Reading plans one partition per group of files, parses each record's headers
first, and lets filters on header columns (``record_type = 'response'``) decide
there whether the rest of the record is worth reading. Payloads are inflated
and decoded only if the schema has the column ``payload``::

    spark.read.schema("record_id string, record_type string").format("warc").load(path)

Writing gives every record a gzip member of its own that states its length, so
that readers step over unwanted records without inflating them. Archives of
other writers, plain or gzipped, are read as well; their records are skipped by
inflating.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage, new_output_dir

#: Column of the source and the header that it holds.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload string"
#: Length and digest of the payload as it is read, whatever the headers state; NULL for revisits. Only on request.
FOUND = ("found_bytes", "found_digest")
#: Each commit adds a list of all archives that count from then on; the one with the highest number holds.
LIST = re.compile(r"_archives-(\d+)\.json")
#: Names of the archives written here; outside a list they belong to a write that failed.
OWN = re.compile(r"part-[0-9a-f]{32}\.warc\.gz")
PARTITION_BYTES = 64 << 20
READ_BYTES = 1 << 16


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a URI or a local path."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def listed_archives(store: fs.FileSystem, folder: str) -> tuple[int, list[tuple[str, int]]]:
    """The number of the latest list, and name and size of the archives in the folder.

    Without a list, number 0, these are all archives that other programs put there.
    """
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
    latest = max(((int(m[1]), f.path) for f in found if (m := LIST.fullmatch(f.base_name))), default=None)
    if latest:
        with store.open_input_stream(latest[1]) as file:
            return latest[0], [tuple(entry) for entry in json.loads(file.read())]
    others = [f for f in found if f.path.endswith((".warc", ".warc.gz")) and not OWN.fullmatch(f.base_name)]
    return 0, [(f.path[len(folder.rstrip("/")) + 1 :], f.size) for f in others]


class _Member:
    """The bytes of the record at ``at``, inflated only as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        file.seek(at)
        start = file.read(READ_BYTES)
        self.file, self.at, self.length = file, at, None
        self.next = at + len(start)
        self.inflate = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        if self.inflate and start[3] & 4 and start[12:14] == b"sl":
            self.length = struct.unpack("<I", start[16:20])[0] or None
        self.data = self.inflate.decompress(start) if self.inflate else start

    def _more(self) -> bool:
        if self.inflate and self.inflate.eof:
            return False
        self.file.seek(self.next)
        read = self.file.read(READ_BYTES)
        self.next += len(read)
        self.data += self.inflate.decompress(read) if self.inflate else read
        return bool(read)

    def head(self) -> bytes:
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        return self.data.partition(b"\r\n\r\n")[0]

    def block(self, start: int, size: int) -> bytes:
        parts, have = [self.data], len(self.data)
        self.data = b""
        while have < start + size and self._more():
            parts.append(self.data)
            have += len(self.data)
            self.data = b""
        return b"".join(parts)[start : start + size]

    def end(self, block_end: int) -> int:
        """Where the next record starts."""
        if not self.inflate:
            return self.at + block_end + 4
        if self.length:
            return self.at + self.length
        while not self.inflate.eof and self._more():
            self.data = b""
        return self.next - len(self.inflate.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_archive(file: pa.NativeFile, columns: list[str], filters: list[Filter]) -> Iterator[tuple]:
    """The wanted columns of every record whose headers pass ``filters``."""
    at, size = 0, file.size()
    while at < size:
        record = _Member(file, at)
        head = record.head()
        fields = _fields(head)
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        start, length = len(head) + 4, int(fields.get("content-length", 0))
        if all(_passes(f, fields.get(HEADERS[f.attribute[0]])) for f in filters):
            row = {name: fields.get(header) for name, header in HEADERS.items()}
            whole = not {"payload", *FOUND}.isdisjoint(columns)
            if whole or "payload_bytes" in columns:
                http = fields.get("content-type", "").startswith("application/http")
                block = record.block(start, length if whole else min(length, READ_BYTES // 4))
                http_head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                stated = _fields(http_head).get("content-length")
                row["payload_bytes"] = int(stated) if stated else length - (len(http_head) + 4 if http else 0)
                if "payload" in columns and row["record_type"] != "revisit":
                    row["payload"] = payload.decode("utf-8", "replace")
                if not set(FOUND).isdisjoint(columns) and row["record_type"] != "revisit":
                    row |= zip(FOUND, (len(payload), _labelled(hashlib.sha1(payload).hexdigest())))
            yield tuple(row.get(c) for c in columns)
        at = record.end(start + length)


def _passes(test: Filter, value: str | None) -> bool:
    if value is None:
        return False
    if isinstance(test, IsNotNull):
        return True
    if isinstance(test, In):
        return value in test.value
    return value.startswith(test.value) if isinstance(test, StringStartsWith) else value == test.value


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)) and test.attribute[0] in HEADERS:
                self.filters.append(test)
            else:
                yield test

    def partitions(self) -> list[Archives]:
        store, folder = open_folder(self.path)
        groups, room = [], 0
        for path, size in sorted((f"{folder}/{name}", size) for name, size in listed_archives(store, folder)[1]):
            if size > room or not groups:
                groups.append(Archives([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(path)
            room -= size
        return groups or [Archives([])]

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, _ = open_folder(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                yield from read_archive(file, self.columns, self.filters)


def _labelled(sha1: str | None) -> str | None:
    """A hexadecimal SHA-1 the way that archives state it, in base 32; a digest that came from an archive stays as it is."""
    return sha1 if sha1 is None or ":" in sha1 else "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()


def _record(row: dict) -> bytes:
    """One record: headers, HTTP headers, and the payload unless the record revisits another."""
    payload = b"" if row["record_type"] == "revisit" else (row["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": _labelled(row["payload_digest"]),
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["refers_to"] else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload),
    }
    head = "".join(f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n" for k, v in fields.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", http.encode(), payload, b"\r\n\r\n"))


def _gzip_member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its own and the inflated length."""
    squeeze = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    length = 24 + len(body) + 8
    known = (length, len(data)) if max(length, len(data)) < 1 << 32 else (0, 0)
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, *known)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    name: str
    size: int


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive; only those of committed tasks enter the folder's list.

    Appending keeps what the list holds already. Overwriting starts a new list; the archives of the old one stay on disk unread.
    """

    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_folder(self.path)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for batch in iterator:
                for i in range(batch.num_rows):
                    file.write(_gzip_member(_record(batch.slice(i, 1).to_pylist()[0])))
            size = file.tell()
        return Written(name, size)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        number, held = listed_archives(store, folder)
        held = [] if self.overwrite else held
        with store.open_output_stream(f"{folder}/_archives-{number + 1}.json") as file:
            file.write(json.dumps(held + [(m.name, m.size) for m in messages if m and m.size]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives that never enter the list are never read."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters pushed into it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record per page to the folder ``path``, beside the archives that it holds already.

    Of pages whose payloads are equal and hold ``least_bytes`` or more, the one
    with the largest id is a response and the others revisit it. A NULL payload
    is an empty one, a NULL url leaves its header out. Rows that repeat id and
    payload get equal records; a row with a NULL id is a response if no equal
    payload has an id. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    shared = cut_lineage(rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(
        F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")), F.lit(">"))
    revisits = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    records = join_measured(rows, shared, "sha1", "left").select(
        name("id").alias("record_id"), F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(date).alias("date"), F.when(revisits, name("first")).alias("refers_to"),
        F.col("sha1").alias("payload_digest"), "payload_bytes", F.when(~revisits, F.col("payload")).alias("payload"))
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the archives that ``archive_pages`` wrote.

    Length and digest are those of the payload found in the archive; a revisit has none and gives what its headers state.
    """
    register_warc(spark)
    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, found_bytes bigint, found_digest string"
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    read = spark.read.format("warc").schema(columns).load(path)
    number = lambda c: F.when(page(c) != "", page(c)).cast("bigint")
    return read.select(number("record_id").alias("page_id"), F.coalesce("found_bytes", "payload_bytes").alias("payload_bytes"),
                       F.regexp_replace(F.coalesce("found_digest", "payload_digest"), "^sha1:", "").alias("payload_digest"), "record_type",
                       number("refers_to").alias("refers_to"))


def rewrite_and_read(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder of the session's shared storage and list its records."""
    path = new_output_dir(pages.sparkSession, "warc")
    archive_pages(pages, path)
    return page_records(pages.sparkSession, path)
