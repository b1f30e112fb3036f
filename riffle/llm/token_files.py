"""Token-id files made of independent zstandard frames with a trailing seek table.

A file holds the ids of a range of documents in ascending doc_id order:

* data frames, each with the whole ids (little-endian unsigned 32-bit) of one
  or more documents, about ``FRAME_BYTES`` before compression;
* an index frame: an Arrow stream with doc_id, n_tokens and frame per document;
* the seek table of the public seekable format: a skippable frame that lists
  for every frame its compressed size, its size and a checksum.

A reader fetches the table and the index and then only the frames it needs.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm.storage import new_folder, stored
from riffle.llm.tokens import encoder, tokenizer_path
from riffle.sources.tables import read_table

FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC, SEEK_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("frame", pa.int32())])


class FrameWriter:
    """Appends checksummed frames to an open file and ends it with the seek table."""

    def __init__(self, out):
        self.out, self.entries, self.zstd = out, [], zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        packed = self.zstd.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEK_MAGIC))


class FrameReader:
    """Reads single frames of a file by number, each checked against its checksum."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        source.seek(size - 9 - count * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.r_[0, np.cumsum(self.entries["packed"], dtype=np.int64)]

    def frame(self, number: int) -> bytes:
        entry = self.entries[number]
        self.source.seek(int(self.starts[number]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(entry["packed"])), max_output_size=int(entry["size"]))
        if len(data) != entry["size"] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {number} is damaged")
        return data

    def index(self) -> pa.Table:
        return pa.ipc.open_stream(self.frame(len(self.entries) - 1)).read_all()


def write_documents(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) in the given order; returns the numbers of documents and ids."""
    writer, index, held = FrameWriter(out), ([], [], []), io.BytesIO()
    for doc_id, ids in documents:
        if held.tell() and held.tell() + len(ids) > FRAME_BYTES:
            writer.add(held.getvalue())
            held = io.BytesIO()
        held.write(ids)
        for column, value in zip(index, (doc_id, len(ids) // 4, len(writer.entries))):
            column.append(value)
    writer.add(held.getvalue())
    table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(index, INDEX)], schema=INDEX)
    packed = io.BytesIO()
    with pa.ipc.new_stream(packed, INDEX) as stream:
        stream.write_table(table)
    writer.add(packed.getvalue())
    writer.finish()
    return len(index[0]), sum(index[1])


def read_documents(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, position of its first id in the file, ids) of the wanted documents, by default of all."""
    reader = FrameReader(source)
    index = reader.index()
    at, number, frame, within = 0, None, b"", 0
    for doc_id, count, home in zip(*(index[c].to_pylist() for c in INDEX.names)):
        if home != number:
            number, frame, within = home, None, 0
        if wanted is None or doc_id in wanted:
            frame = reader.frame(home) if frame is None else frame
            yield doc_id, at, frame[within : within + 4 * count]
        at, within = at + count, within + 4 * count


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode all of ``docs`` (doc_id, text) into files below ``folder``.

    Each document's ids are those of its whole text (null: none) and
    ``end_id``.  Documents are in ascending doc_id order within and across
    files, a null doc_id first.  Returns per file: file, part (its place in the
    order), n_docs and n_ids.  A repeated attempt of a task writes a file of its
    own, and only the file of the attempt that succeeded is listed.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encode = encoder(tokenizer).encode

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in (b for group in ([first], batches) for b in group):
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    yield doc_id, encode(text.as_py()) + end

        part = TaskContext.get().partitionId()
        files, path = pafs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.zst"
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            n_docs, n_ids = write_documents(out, documents())
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "part": [part], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "file string, part long, n_docs long, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document in the files of ``write_token_files``: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, ids_crc32 is the unsigned
    checksum of its ids as bytes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                store, path = pafs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as source:
                    rows = [(d, before + at, len(ids) // 4, zlib.crc32(ids)) for d, at, ids in read_documents(source)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # One row per file: the running total is over a handful of rows.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        files.select("file", "part", before.alias("before"))
        .repartition(max(1, files.count()))  # A task per file; without a number, small rows are merged into one task.
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the byte-level ids of all documents into seekable files and read each document back."""
    files = write_token_files(read_table(spark, folder, "documents"), new_folder(spark), tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(files)
