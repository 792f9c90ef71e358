"""Read and write WARC archives as a Spark data source.

    register(spark)
    records.write.format("warc").mode("append").save(path)
    spark.read.format("warc").load(path).where("record_type = 'response'")

Spark keeps the predicates it has pushed down with the loaded DataFrame, so load
the archives again for a query with other predicates.

Every record is a gzip member of its own, as the format asks.  Members written
here carry their length in the gzip header, so a reader that does not want a
record, by its type or another header, goes on to the next without inflating it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter,
                                    In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, date string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING = "_files.json"
#: Archives are slow to read, so a task gets less than a file may hold.
PARTITION_BYTES, FILE_BYTES = 32 << 20, 128 << 20
BATCH_BYTES = 8 << 20
#: Bytes read, and inflated, at a time while a record's headers are looked at.
HEADER_STEP = 2 << 10


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


def member(record: bytes) -> bytes:
    """A gzip member with its own and its content's length in an ``sl`` field."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = len(body) + 32
    sizes = struct.pack("<2sHII", b"sl", 8, length if length < 2**32 else 0, len(record) % 2**32)
    return (b"\x1f\x8b\x08\x04" + b"\0" * 4 + b"\0\xff" + struct.pack("<H", len(sizes)) + sizes + body
            + struct.pack("<II", zlib.crc32(record), len(record) % 2**32))


def to_record(row: dict) -> bytes:
    """The bytes of a record.  A revisit has the HTTP header only, which still
    tells the length of the payload it stands for."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    values = row | {"payload_digest": "sha1:" + digest(payload), "record_id": f"<{row['record_id']}>",
                    "refers_to": f"<{row['refers_to']}>" if row.get("refers_to") else None}
    lines = ["WARC/1.1", *(f"{name}: {values[key]}" for key, name in HEADERS.items() if values.get(key) is not None)]
    lines += [f"WARC-Profile: {SAME_PAYLOAD}"] * revisit
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    clean = [re.sub(r"[\x00-\x1f]", lambda c: f"%{ord(c[0]):02X}", line) for line in lines]
    return "\r\n".join(clean).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers_of(head: bytes) -> dict[str, str]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not first.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {first[:40]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def buffered(file) -> io.BufferedReader:
    """``file`` with one read for many small records; a far seek still skips."""
    return io.BufferedReader(file, 256 << 10)


class _Member:
    """One gzip member, inflated only as far as it is read."""

    def __init__(self, file, at: int):
        self.file, self.at, self.inflate, self.ready = file, at, zlib.decompressobj(31), b""
        file.seek(at)
        start = file.read(HEADER_STEP)
        self.length = 0
        if start[3:4] == b"\x04" and start[12:14] == b"sl":
            self.length = struct.unpack("<I", start[16:20])[0]
        self.waiting = start

    def more(self, step: int = 1 << 20) -> bool:
        """Inflate at most ``step`` bytes more; false at the member's end."""
        if self.inflate.eof:
            return False
        if not self.waiting and not (data := self.file.read(min(step, 64 << 10))):
            raise EOFError(f"record at byte {self.at} is cut short")
        self.ready += self.inflate.decompress(self.waiting or data, step)
        self.waiting = self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready and self.more(HEADER_STEP):
            pass
        head, _, self.ready = self.ready.partition(mark)
        return head

    def rest(self) -> bytes:
        parts = [self.ready]
        self.ready = b""
        while self.more():
            parts.append(self.ready)
            self.ready = b""
        return b"".join(parts)

    def end(self) -> int:
        """Where the next member starts: known, or found by inflating on."""
        if self.length:
            return self.at + self.length
        while self.more():
            self.ready = b""
        return self.file.tell() - len(self.inflate.unused_data)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans whole files to partitions, and tests headers before payloads."""

    def __init__(self, path: str):
        self.path, self.wanted = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, EqualNullSafe, In)) else None
            if name in HEADERS:
                self.wanted.append((name, set(f.value) if isinstance(f, In) else {f.value}))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = filesystem(self.path)
        found = {i.path: i.size for i in store.get_file_info(fs.FileSelector(path, allow_not_found=False))
                 if i.type == fs.FileType.File}
        lists = [p for p in found if p.endswith(LISTING)]
        if lists:  # only files of finished writes count
            names = {name for p in lists for name in json.loads(store.open_input_stream(p).read())}
            found = {p: size for p, size in found.items() if p.rpartition("/")[2] in names}
        groups, room = [], 0
        for name, size in sorted(found.items()):
            if not name.endswith(".warc.gz"):
                continue
            if room < size or not groups:
                groups.append(Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(name)
            room -= size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in partition.paths:
            for row in self.records(path):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= BATCH_BYTES or len(rows) >= 10_000:
                    yield self.batch(rows)
                    rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def records(self, path: str) -> Iterator[dict]:
        store, _ = filesystem(self.path)
        with store.open_input_file(path) as raw, buffered(raw) as file:
            at, end = 0, raw.size()
            while at < end:
                record = _Member(file, at)
                headers = headers_of(record.until(b"\r\n\r\n"))
                row = {key: headers.get(name.lower()) for key, name in HEADERS.items()}
                for key in ("record_id", "refers_to"):
                    row[key] = row[key] and row[key].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if all(row[name] in values for name, values in self.wanted):
                    yield row | self.payload(row, headers, record)
                at = record.end()

    @staticmethod
    def payload(row: dict, headers: dict[str, str], record: _Member) -> dict:
        block = record.rest()[:int(headers["content-length"])]
        if not headers.get("content-type", "").startswith("application/http"):
            return {"payload": block, "payload_bytes": len(block)}
        head, _, body = block.partition(b"\r\n\r\n")
        if row["record_type"] == "revisit":
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            return {"payload": None, "payload_bytes": int(length[1]) if length else None}
        if row["payload_digest"] and digest(body) != row["payload_digest"]:
            raise ValueError(f"payload of {row['record_id']} does not match its digest")
        return {"payload": body, "payload_bytes": len(body)}

    @staticmethod
    def batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; a listing makes them count at the end,
    so what a lost or repeated task leaves behind is never read."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, path = filesystem(self.path)
        store.create_dir(path, recursive=True)
        names, file = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if file is None or file.tell() >= FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                file.write(member(to_record(row)))
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = filesystem(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{uuid.uuid4().hex}{LISTING}") as file:
            file.write(json.dumps([name for m in messages if m for name in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, path = filesystem(self.path)
        for name in (name for m in messages if m for name in m.names):
            store.delete_file(f"{path}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known, with header predicates pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A record per row of ``pages`` (``page_id, url, html``).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others revisit it.  A NULL html is an
    empty payload.  A page without an id is always a response.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    held = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    firsts = (held.where(F.col("bytes") >= least_bytes).groupBy("sha1", "bytes")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    revisits = (held.join(firsts, ["sha1", "bytes"]).where("page_id <> first")
                .select("page_id", "sha1", "first").distinct())
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return (pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
            .join(revisits, ["page_id", "sha1"], "left").select(
                urn("page_id").alias("record_id"),
                F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
                F.col("url").alias("target_uri"), F.when(F.col("first").isNotNull(), urn("first")).alias("refers_to"),
                F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "payload"))
