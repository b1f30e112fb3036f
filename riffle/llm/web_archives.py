"""Web archives packaged as ZIP files, read by ranges without extraction.

An archive is a ZIP file of stored (not deflated) members: WARC files of
single-record gzip members, and an index that gives each record's place.  A
reader fetches the end of the file, parses the central directory (ZIP64 where
sizes or offsets need it), locates the members, reads the index and then the
byte ranges of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.storage import new_folder, stored
from riffle.sources.tables import read_table

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
#: Compressed bytes of the records that one task reads at a time.
RANGE_BYTES = 8 << 20
LOCAL, CENTRAL, END = b"PK\x03\x04", b"PK\x01\x02", b"PK\x05\x06"
END_64, LOCATOR_64 = b"PK\x06\x06", b"PK\x06\x07"
FULL_32, FULL_16 = 0xFFFFFFFF, 0xFFFF


class ZipWriter:
    """Streams stored members into a file; sizes follow each member's data and stand in ZIP64 fields."""

    def __init__(self, out):
        self.out, self.at, self.members = out, 0, []

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def member(self, name: str, parts: Iterator[bytes]) -> None:
        start, checksum, size = self.at, 0, 0
        # Version 4.5, sizes in a descriptor after the data, no compression.
        self._write(LOCAL + struct.pack("<5H3I2H", 45, 8, 0, 0, 33, 0, FULL_32, FULL_32, len(name), 20) + name.encode())
        self._write(struct.pack("<2H2Q", 1, 16, 0, 0))
        for part in parts:
            checksum, size = zlib.crc32(part, checksum), size + len(part)
            self._write(part)
        self._write(b"PK\x07\x08" + struct.pack("<I2Q", checksum, size, size))
        self.members.append((name, start, checksum, size))

    def finish(self) -> None:
        start = self.at
        for name, at, checksum, size in self.members:
            extra = struct.pack("<2H3Q", 1, 24, size, size, at)
            self._write(
                CENTRAL + struct.pack("<6H3I5H2I", 45, 45, 8, 0, 0, 33, checksum, FULL_32, FULL_32, len(name), len(extra), 0, 0, 0, 0, FULL_32)
                + name.encode() + extra
            )
        size, count, end = self.at - start, len(self.members), self.at
        self._write(END_64 + struct.pack("<Q2H2I4Q", 44, 45, 45, 0, 0, count, count, size, start))
        self._write(LOCATOR_64 + struct.pack("<IQI", 0, end, 1))
        self._write(END + struct.pack("<4H2IH", 0, 0, FULL_16, FULL_16, FULL_32, FULL_32, 0))


def read_range(source, start: int, size: int) -> bytes:
    source.seek(start)
    return source.read(size)


def stored_members(source) -> dict[str, tuple[int, int]]:
    """(start of its data, size) of each stored member of an open ZIP file."""
    length = source.size()
    tail_at = max(0, length - 22 - FULL_16)
    tail = read_range(source, tail_at, length - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    _, _, _, count, size, start, _ = struct.unpack_from("<4H2IH", tail, end + 4)
    if FULL_16 == count or FULL_32 in (size, start):
        at = tail_at + end - 20
        locator = read_range(source, at, 20) if at >= 0 else b""
        if locator[:4] == LOCATOR_64:
            record = read_range(source, struct.unpack_from("<IQ", locator, 4)[1], 56)
            if record[:4] != END_64:
                raise ValueError("damaged ZIP64 end of central directory")
            count, size, start = struct.unpack_from("<3Q", record, 32)
    directory, at, members = read_range(source, start, size), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != CENTRAL:
            raise ValueError("damaged central directory")
        method, packed, full, n_name, n_extra, n_comment, offset = (
            struct.unpack_from(kind, directory, at + place)[0]
            for kind, place in (("<H", 10), ("<I", 20), ("<I", 24), ("<H", 28), ("<H", 30), ("<H", 32), ("<I", 42))
        )
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, place = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while place + 4 <= len(extra):
            kind, n = struct.unpack_from("<2H", extra, place)
            if kind == 1:
                # ZIP64 values stand only for the fields that are full, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, place + 4))
                full = next(wide) if full == FULL_32 else full
                packed = next(wide) if packed == FULL_32 else packed
                offset = next(wide) if offset == FULL_32 else offset
            place += 4 + n
        if method == 0:
            head = read_range(source, offset, 30)
            if head[:4] != LOCAL:
                raise ValueError(f"damaged header of {name}")
            members[name] = (offset + 30 + sum(struct.unpack_from("<2H", head, 26)), packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A response record, or with ``original`` a revisit that refers to that page and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    target = "".join((url or "").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head[2:2] = [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's page_id, url, type, refers_to, payload (None in a revisit), payload_bytes and payload_digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda uri: int(uri[10:-1]) if uri and uri != "<urn:page:>" else None
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, least_payload: int = 0) -> DataFrame:
    """One record per row of ``pages`` (page_id, url, html) in archives below ``folder``; returns their files.

    Of rows with equal payloads of at least ``least_payload`` bytes (a null html
    is an empty payload) that with the largest page_id is a response and the
    others are revisits of it.  Rows without a page_id, and rows that repeat the
    response's, are responses.  A repeated attempt of a task writes an archive
    of its own, and only that of the attempt that succeeded is listed.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    narrow = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    copies = (
        narrow.where(F.col("size") >= least_payload).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    )
    revisits = stored(narrow.join(copies, "digest").where("page_id < original and size >= " + str(int(least_payload))).select("page_id", "digest", "original"))
    rows = pages.withColumn("digest", F.sha1("html")).join(revisits.distinct(), ["page_id", "digest"], "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        index, at = [], 0

        def records() -> Iterator[bytes]:
            nonlocal at
            for batch in (b for group in ([first], batches) for b in group):
                for page_id, url, html, original in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "original"))):
                    packed = gzip.compress(warc_record(page_id, url, html.encode(), original), 1, mtime=0)
                    index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(packed)}))
                    at += len(packed)
                    yield packed

        files, path = pafs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.zip"
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            archive = ZipWriter(out)
            archive.member(WARC_MEMBER, records())
            archive.member(INDEX_MEMBER, iter(["\n".join(index).encode()]))
            archive.finish()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(rows.mapInArrow(write, "file string, records long"))


def record_ranges(files: DataFrame) -> DataFrame:
    """Byte ranges (file, start, lengths) of successive records, from the directory and index of each archive."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                store, path = pafs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as source:
                    members = stored_members(source)
                    records = [json.loads(x) for x in read_range(source, *members[INDEX_MEMBER]).splitlines()]
                base, ranges = members[WARC_MEMBER][0], []
                for r in records:
                    if not ranges or sum(ranges[-1][1]) + r["length"] > RANGE_BYTES:
                        ranges.append((base + r["offset"], []))
                    ranges[-1][1].append(r["length"])
                if ranges:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([uri] * len(ranges)), pa.array([r[0] for r in ranges], pa.int64()), pa.array([r[1] for r in ranges], pa.list_(pa.int64()))],
                        ["file", "start", "lengths"],
                    )

    return files.select("file").mapInArrow(locate, "file string, start long, lengths array<long>")


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all archives: page_id, payload_bytes, payload_digest, record_type, refers_to, and url and payload on demand."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["url", "payload"] * with_payload
    kinds = {"payload_digest": "string", "record_type": "string", "url": "string", "payload": "binary"}
    arrow = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start, lengths in zip(*(batch[c].to_pylist() for c in ("file", "start", "lengths"))):
                store, path = pafs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as source:
                    data = read_range(source, start, sum(lengths))
                records, at = [], 0
                for length in lengths:
                    records.append(parse_record(gzip.decompress(data[at : at + length])))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], arrow[kinds.get(n, "long")]) for n in names], names)

    # As many tasks as wrote the archives; without a number, the small rows are merged into one task.
    tasks = max(1, files.count())
    ranges = record_ranges(files.repartition(tasks)).repartition(tasks)
    return ranges.mapInArrow(read, ", ".join(f"{n} {kinds.get(n, 'long')}" for n in names))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe the records that are read back."""
    return read_archives(write_archives(read_table(spark, folder, "pages"), new_folder(spark)))
