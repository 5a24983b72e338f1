"""Web archives (WARC 1.1) as a Spark data source, and pages as archive records.

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

A file is one partition, each of its records a gzip member that states its
compressed length. The reader unpacks a record's headers first; where a
pushed-down predicate on the type or another header fails, or the option
``payload`` is ``false``, it goes on at the next member and never reads or
unpacks the payload. Archives from elsewhere, whose members don't state their
length, are read through. A payload that an earlier record holds already is
written as a revisit: headers only.
"""

from __future__ import annotations

import datetime
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from trackscope.llm.storage import open_store
from trackscope.session import ship_package

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, payload binary"
)
FILE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
LEAST_REVISIT_BYTES = 100

# Columns that are headers as they stand.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] if row["record_type"] != "revisit" else None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head = ["WARC/1.1"]
    for column, name in _HEADERS.items():
        value = row.get(column) or (date if column == "date" else None)
        if value is not None:
            head.append(f"{name}: {quote(value, safe=':/?#[]@!$&()*+,;=%<>.~ -_') if column == 'target_uri' else value}")
    if row["record_type"] == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload or b'')}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


# A gzip header with one extra field of ours, "SZ": the member's length in eight bytes.
_GZIP_HEAD = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x04\xff" + struct.pack("<H2sH", 12, b"SZ", 8)
_HEAD_BYTES = len(_GZIP_HEAD) + 8


def _member(record: bytes) -> bytes:
    """The record as a gzip member that states its own length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return _GZIP_HEAD + struct.pack("<Q", _HEAD_BYTES + len(body) + len(end)) + body + end


class _Member:
    """Reads one member's unpacked bytes, as many as asked for."""

    def __init__(self, file: pa.NativeFile, end: int) -> None:
        self._file, self._end, self._unpacker = file, end, zlib.decompressobj(-15)

    def read(self, n: int) -> bytes:
        out = b""
        while len(out) < n and not self._unpacker.eof:
            packed = self._unpacker.unconsumed_tail or self._file.read(min(max(n // 4, 2048), self._end - self._file.tell()))
            if not packed:
                break
            out += self._unpacker.decompress(packed, n - len(out))
        return out


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Files get their names when the whole write succeeds; attempts that failed leave no archive."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        paths, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{paths[-1]}.part", compression=None), 0
                record = _member(_record(row, self.date))
                out.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        for path in (p for m in messages if m for p in m.paths):
            store.move(f"{path}.part", path)

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = open_store(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(f"{path}.part")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path = path
        self.payload = payload
        self.wanted: list[tuple[str, frozenset[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in _HEADERS:
                values = f.value if isinstance(f, In) else (f.value,)
                self.wanted.append((_HEADERS[f.attribute[0]].lower(), frozenset(values)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow.fs import FileSelector

        store, folder = open_store(self.path)
        files = store.get_file_info(FileSelector(folder, allow_not_found=False))
        return [InputPartition(f.path) for f in sorted(files, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:
            return
        store, _ = open_store(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.value) as file, store.open_input_stream(partition.value) as raw:  # unpacks by the name
            for row in self._members(file) if file.read(len(_GZIP_HEAD)) == _GZIP_HEAD else self._records(raw):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _members(self, file: pa.NativeFile) -> Iterator[dict]:
        """The records of a file whose members all state their length."""
        at, size = 0, file.size()
        while at < size:
            file.seek(at)
            head = file.read(_HEAD_BYTES)
            if head[:-8] != _GZIP_HEAD:
                raise ValueError(f"no member of this format at byte {at}")
            at += struct.unpack("<Q", head[-8:])[0]
            yield from self._records(_Member(file, at), piece=4096, skip=False)

    def _records(self, raw: pa.NativeFile | _Member, piece: int = 1 << 20, skip: bool = True) -> Iterator[dict]:
        """The records of a stream; without ``skip`` only the first one, and nothing behind what is asked for is read."""
        source = _Buffered(raw, piece)
        while (line := source.line()) is not None:
            if not line:
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
            headers = source.headers()
            end = source.at + int(headers["content-length"])
            if all(headers.get(name) in values for name, values in self.wanted):
                http = {}
                if headers.get("content-type", "").startswith("application/http"):
                    source.line()
                    http = source.headers()
                length = end - source.at
                revisit = headers["warc-type"] == "revisit"
                yield {column: headers.get(name.lower()) for column, name in _HEADERS.items()} | {
                    "payload_bytes": int(http.get("content-length", length)) if revisit else length,
                    "payload": source.take(length) if self.payload and not revisit else None,
                }
            if not skip:
                return
            source.seek(end)


class _Buffered:
    """Lines and bytes of a stream, read in pieces."""

    def __init__(self, raw: pa.NativeFile, piece: int = 1 << 20) -> None:
        self._raw, self._piece, self._held, self._first, self.at = raw, piece, b"", 0, 0

    def _fill(self, n: int) -> bytes:
        """At least n bytes from here on, or all there are."""
        start = self.at - self._first
        if len(self._held) - start < n:
            rest = self._held[start:]
            self._held, self._first = rest + self._raw.read(max(self._piece, n - len(rest))), self.at
            start = 0
        return self._held

    def line(self) -> bytes | None:
        n = 4096
        while True:
            held = self._fill(n)
            start = self.at - self._first
            end = held.find(b"\n", start)
            if end >= 0:
                self.at += end + 1 - start
                return held[start:end].rstrip(b"\r")
            if len(held) - start < n:
                return None
            n *= 2

    def headers(self) -> dict[str, str]:
        out = {}
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            out[name.strip().lower()] = value.strip()
        return out

    def take(self, n: int) -> bytes:
        held = self._fill(n)
        start = self.at - self._first
        self.at += n
        return held[start : start + n]

    def seek(self, at: int) -> None:
        while (end := self._first + len(self._held)) < at and (piece := self._raw.read(self._piece)):
            self._held, self._first = piece, end
        self.at = at


_ARROW = pa.schema(
    [(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in SCHEMA.split(", ")]
)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with predicate pushdown for Python sources on."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive records of web pages: the first page with a payload is its response, later ones revisit it.

    Payloads under 100 bytes are always responses; a null page is an empty
    payload. Rows that repeat the first page are responses too.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    large = rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    placed = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return placed.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), urn("id").alias("record_id"),
        F.when(revisit, urn("first")).alias("refers_to"), "target_uri", F.lit(None).cast("string").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A response's size and digest are those of the payload read back.
    """
    records = spark.read.format("warc").load(folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    held = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(held, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
