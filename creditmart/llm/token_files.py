"""Token files: a corpus as token ids that can be read document by document.

A file is a series of independent zstandard frames and ends in a seek table in
the seekable zstandard format, with a checksum of each frame's content. Before
the seek table stands an index frame with the documents of each frame. Both are
skippable frames, so plain zstandard tools read the file too. A reader fetches
the two tables and then decompresses only the frames it needs.

Content of a frame, little-endian: number of documents (uint32), bytes per id
(uint32), doc_ids (int64 each), null flags of the doc_ids (uint8 each), token
counts (uint32 each), then all token ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.encoding import WordEncoder
from creditmart.llm.tables import written
from creditmart.llm.words import starts_of
from creditmart.sources.workspace import new_scratch

#: Numbers fixed by the seekable zstandard format, and one of its free skippable frame types for the index.
SEEK_TABLE_MAGIC, SEEKABLE_MAGIC, INDEX_MAGIC, CHECKSUM_FLAG = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50, 0x80
#: Token ids after which a frame is closed.
FRAME_TOKENS = 262_144
INDEX_ENTRY = np.dtype([("first_document", "<i8"), ("n_documents", "<i8"), ("min_id", "<i8"), ("max_id", "<i8")])
SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


class TokenFileWriter:
    def __init__(self, stream, id_width: int):
        self.stream, self.width = stream, id_width
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.seek: list[tuple] = []
        self.index: list[tuple] = []
        self.documents = 0

    def add(self, doc_ids: np.ndarray, nulls: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, as frames of about ``FRAME_TOKENS`` ids; a document is never split."""
        starts = starts_of(counts)
        first = 0
        while first < len(counts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + FRAME_TOKENS)))
            last = min(last, len(counts))
            part = slice(first, last)
            content = b"".join((struct.pack("<II", last - first, self.width), doc_ids[part].astype("<i8").tobytes(),
                                nulls[part].astype("u1").tobytes(), counts[part].astype("<u4").tobytes(),
                                ids[starts[first]:starts[last]].astype(f"<u{self.width}").tobytes()))
            frame = self.compressor.compress(content)
            self.stream.write(frame)
            self.seek.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            known = doc_ids[part][~nulls[part]]
            self.index.append((self.documents, last - first, *((known.min(), known.max()) if len(known) else (1, 0))))
            self.documents += last - first
            first = last

    def close(self) -> None:
        index = np.array(self.index, INDEX_ENTRY).tobytes()
        self.stream.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        seek = np.array(self.seek, SEEK_ENTRY).tobytes() + struct.pack("<IBI", len(self.seek), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(seek)) + seek)


class TokenFileReader:
    """Random access to the documents of one file opened for reading."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        frames, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError("not a token file")
        at = size - 9 - frames * SEEK_ENTRY.itemsize
        self.seek = np.frombuffer(self._read(at, frames * SEEK_ENTRY.itemsize), SEEK_ENTRY)
        at -= 8 + frames * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(self._read(at, frames * INDEX_ENTRY.itemsize), INDEX_ENTRY)
        self.offsets = starts_of(self.seek["compressed"].astype(np.int64))
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def frame(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """doc_ids, their null flags, token counts and all token ids of one frame, its checksum verified."""
        entry = self.seek[number]
        content = self.decompressor.decompress(self._read(int(self.offsets[number]), int(entry["compressed"])),
                                               max_output_size=int(entry["content"]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {number} is damaged")
        n, width = struct.unpack_from("<II", content)
        arrays, at = [], 8
        for kind in ("<i8", "u1", "<u4"):
            arrays.append(np.frombuffer(content, kind, n, at))
            at += n * np.dtype(kind).itemsize
        return arrays[0], arrays[1].astype(bool), arrays[2].astype(np.int64), np.frombuffer(content, f"<u{width}", -1, at)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Token ids of every document with this doc_id; only frames that may hold it are decompressed."""
        found = []
        for number in np.flatnonzero((self.index["min_id"] <= doc_id) & (doc_id <= self.index["max_id"])):
            doc_ids, nulls, counts, ids = self.frame(number)
            starts = starts_of(counts)
            found += [ids[starts[i]:starts[i + 1]] for i in np.flatnonzero((doc_ids == doc_id) & ~nulls)]
        return found


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every document and write the ids to files in ascending doc_id order.

    ``documents`` needs doc_id and text; other columns are ignored. Null doc_ids
    come first, equal ones stay in input order; a null text is empty, and every
    document ends in ``end_id``. Returns the list of files: file (their order),
    path, n_documents, n_tokens and start (ids in earlier files). A task that is
    run again writes a new file, and the list names those that count.
    """
    folder = new_scratch(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, tokens = WordEncoder.shared(tokenizer_path), None, 0
        system, root = open_folder(folder)
        path = f"{root}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                system.create_dir(root, recursive=True)
                writer = TokenFileWriter(system.open_output_stream(path, compression=None), 2 if encoder.size <= 2**16 else 4)
            counts, ids = encoder.encode(batch.column("text"), end_id)
            keys = batch.column("doc_id")
            if batch.num_rows:
                writer.add(keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False), counts, ids)
            tokens += int(counts.sum())
        if writer is not None:
            writer.close()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "n_documents": [writer.documents], "n_tokens": [tokens]})

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
               .repartitionByRange(F.col("doc_id"), F.col("row")).sortWithinPartitions("doc_id", "row"))
    files = written(ordered.select("doc_id", "text").mapInArrow(
        write, "file int, path string, n_documents long, n_tokens long"), "token-files")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return written(files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
                   .withColumn("folder", F.lit(folder)), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and ids (little-endian uint32 bytes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, _ = open_folder(row["folder"])
                with system.open_input_file(row["path"]) as stream:
                    reader, start = TokenFileReader(stream), row["start"]
                    for number in range(len(reader.seek)):
                        doc_ids, nulls, counts, ids = reader.frame(number)
                        offsets = starts_of(counts)
                        data = pa.py_buffer(ids.astype("<u4").tobytes())
                        binary = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets * 4), data])
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=nulls), pa.array(start + offsets[:-1]),
                                                          binary.cast(pa.binary())], ["doc_id", "start", "ids"])
                        start += int(offsets[-1])

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
