"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write``.

Archives are plain gzip members, one per record. The writer notes each member's packed length in
an extra gzip field, so the reader can pass over a record after its headers. Record type and
header filters are pushed down: a record that fails them is never unpacked beyond its headers.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, headers map<string,string>, payload binary"
)
HEADER_OF = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
PAYLOAD_BYTES = "X-Payload-Length"
LENGTH_FIELD = b"sl"
LISTING = "archives.txt"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``: local, or any that pyarrow knows by its scheme."""
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_member(record: bytes) -> bytes:
    """One gzip member whose extra field holds its own packed length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    total = 10 + 2 + 12 + len(body) + 8
    extra = LENGTH_FIELD + struct.pack("<HQ", 8, total)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: Row) -> bytes:
    """A row as one WARC record: named headers, then an HTTP response around the payload."""
    payload = bytes(row.payload or b"")
    headers = dict(row.headers or {})
    for column, name in HEADER_OF.items():
        if row[column] is not None:
            value = row[column]
            headers[name] = f"sha1:{value}" if column == "payload_digest" else value
    headers[PAYLOAD_BYTES] = str(row.payload_bytes if row.payload_bytes is not None else len(payload))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = http + f"Content-Length: {headers[PAYLOAD_BYTES]}\r\n\r\n".encode() + payload
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = str(len(body))
    clean = lambda text: text.replace("\r", " ").replace("\n", " ")
    lines = "".join(f"{name}: {clean(value)}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


@dataclass
class ArchiveWritten(WriterCommitMessage):
    name: str


class ArchiveWriter(DataSourceWriter):
    """Each task writes one archive; only those of finished tasks enter the folder's listing."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator[Row]) -> ArchiveWritten:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for row in rows:
                out.write(pack_member(record_bytes(row)))
        return ArchiveWritten(name)

    def commit(self, messages: list[ArchiveWritten | None]) -> None:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{LISTING}") as out:
            out.write("".join(f"{m.name}\n" for m in messages if m).encode())

    def abort(self, messages: list[ArchiveWritten | None]) -> None:
        system, folder = open_folder(self.path)
        for message in messages:
            if message:
                system.delete_file(f"{folder}/{message.name}")


@dataclass
class Archive(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    """One partition per archive of the listing, or per .warc.gz file where there is none."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.required: dict[str, str] = {}

    def pushFilters(self, filters):
        """Take equality on record_type and the other header columns; Spark keeps the rest."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, EqualTo) else None
            if name in HEADER_OF and len(condition.attribute) == 1 and name not in self.required:
                self.required[name] = condition.value
            else:
                yield condition

    def partitions(self) -> list[Archive]:
        system, folder = open_folder(self.path)
        if system.get_file_info(f"{folder}/{LISTING}").type == fs.FileType.File:
            with system.open_input_stream(f"{folder}/{LISTING}") as listing:
                names = listing.read().decode().split()
        else:
            names = [x.base_name for x in system.get_file_info(fs.FileSelector(folder))
                     if x.base_name.endswith(".warc.gz")]
        return [Archive(name) for name in sorted(names)]

    def read(self, partition: Archive) -> Iterator[tuple]:
        system, folder = open_folder(self.path)
        with system.open_input_file(f"{folder}/{partition.path}") as file:
            at, size = 0, file.size()
            while at < size:
                member = Member(file, at)
                headers = member.headers()
                named = {column: headers.get(name) for column, name in HEADER_OF.items()}
                if named["payload_digest"]:
                    named["payload_digest"] = named["payload_digest"].rpartition(":")[2]
                if all(named[column] == value for column, value in self.required.items()):
                    payload = member.payload() if self.with_payload else None
                    length = headers.get(PAYLOAD_BYTES)
                    yield (*named.values(), int(length) if length else None, headers, payload)
                at = member.end()


class Member:
    """One gzip member, unpacked only as far as it is asked for."""

    def __init__(self, file, at: int):
        self.file, self.at = file, at
        self.unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.record = b""
        self.next = at
        file.seek(at)
        head = file.read(24)
        self.length = None
        if len(head) == 24 and head[3] & 4 and head[12:14] == LENGTH_FIELD:
            self.length = struct.unpack("<Q", head[16:24])[0]

    def unpack(self) -> bool:
        """Unpack one more chunk; False at the end of the member."""
        if self.unpacker.eof:
            return False
        self.file.seek(self.next)
        packed = self.file.read(CHUNK)
        if not packed:
            raise ValueError(f"archive ends within the record at byte {self.at}")
        self.record += self.unpacker.decompress(packed)
        self.next += len(packed) - len(self.unpacker.unused_data)
        return True

    def headers(self) -> dict[str, str]:
        if self.length is not None:  # a first look that unpacks little more than the headers
            self.file.seek(self.at)
            packed = self.file.read(min(self.length, 4096))
            self.record = self.unpacker.decompress(packed, 2048)
            packed_left = self.unpacker.unconsumed_tail
            self.next = self.at + len(packed) - len(packed_left) - len(self.unpacker.unused_data)
        while b"\r\n\r\n" not in self.record and self.unpack():
            pass
        lines = self.record.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
        return {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def payload(self) -> bytes:
        parts = [self.record]
        self.record = b""
        while self.unpack():
            parts.append(self.record)
            self.record = b""
        self.record = b"".join(parts)
        body = self.record.partition(b"\r\n\r\n")[2][:-4]
        return body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP/") else body

    def end(self) -> int:
        if self.length is not None:
            return self.at + self.length
        while self.unpack():
            self.record = b""
        return self.next


class WarcSource(DataSource):
    """Options: path (a folder), payload ("false" reads headers alone)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of every archive in a folder."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (columns of SCHEMA) as archives into a folder that doesn't exist yet."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A WARC record for each page (page_id, url, html); equal payloads are stored once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is the response and the others revisit it. Null payloads are empty; pages without
    an id are always responses; so are rows that repeat the largest id. Other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url",
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= least_bytes
    firsts = pages.where(long_enough).groupBy(F.col("sha1").alias("same")).agg(
        F.max("page_id").alias("first_id"))
    revisit = long_enough & (F.col("page_id") < F.col("first_id"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))
    return pages.join(firsts, F.col("sha1") == F.col("same"), "left").select(
        F.coalesce(urn("page_id"), F.lit("<urn:page:>")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit("1970-01-01T00:00:00Z").alias("date"),
        F.when(revisit, urn("first_id")).alias("refers_to"),
        base32("sha1").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisit, F.create_map(F.lit("WARC-Profile"), F.lit(REVISIT_PROFILE))).alias("headers"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def base32(hexadecimal: str):
    """A column of 40 hexadecimal digits as 32 base32 digits."""
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    def digit(i: int):
        bits = F.substring(hexadecimal, i * 5 // 4 + 1, 3)  # 12 bits hold the 5 wanted ones
        value = F.conv(F.rpad(bits, 3, "0"), 16, 10).cast("int")
        shift = 12 - 5 - i * 5 % 4
        return F.substr(digits, F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1))

    return F.concat(*[digit(i) for i in range(32)])
