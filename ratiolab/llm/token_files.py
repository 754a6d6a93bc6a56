"""Token files: the ids of many documents in independent zstandard frames that can be read one by one.

A file holds, in this order:

- frames with the little-endian unsigned 32-bit ids of consecutive documents, each with a checksum;
- a skippable frame with the document index: doc_id, number of ids and frame of every document;
- the seek table of the seekable zstandard format, as a skippable frame at the end.

Plain zstandard tools can therefore decompress a whole file, and readers find single documents.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratiolab.llm.encoding import shared_encoder, tokenizer_file
from ratiolab.llm.tables import checkpointed, table
from ratiolab.session import ensure_checkpoint_dir

FRAME_BYTES = 1 << 18
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NULL_ID = -(2**63)  # stands for a null doc_id in the index
INDEX = np.dtype([("doc_id", "<i8"), ("n_ids", "<i8"), ("frame", "<i4")])


class TokenFileWriter:
    """Writes documents in the order they come."""

    def __init__(self, file, level: int = 3):
        self.file = file
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.frames: list[tuple[int, int]] = []
        self.index: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((NULL_ID if doc_id is None else doc_id, len(ids) // 4, len(self.frames)))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.file.write(frame)
        self.frames.append((len(frame), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        index = np.array(self.index, dtype=INDEX).tobytes()
        self.file.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        entries = b"".join(struct.pack("<II", *f) for f in [*self.frames, (len(index) + 8, 0)])
        self.file.write(struct.pack("<II", TABLE_MAGIC, len(entries) + 9) + entries)
        self.file.write(struct.pack("<IBI", len(self.frames) + 1, 0, SEEKABLE_MAGIC))
        self.file.close()


class TokenFileReader:
    """Reads documents of one file; only their frames are decompressed, and damage raises an error."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        n, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file")
        sizes = np.frombuffer(self._at(size - 9 - 8 * n, 8 * n), dtype="<u4").reshape(-1, 2)[:, 0].astype(np.int64)
        self.starts = np.append(0, np.cumsum(sizes))
        self.index = np.frombuffer(self._at(int(self.starts[-2]) + 8, int(sizes[-1]) - 8), dtype=INDEX)

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def documents(self, rows: np.ndarray | None = None) -> Iterator[tuple[int | None, bytes]]:
        """doc_id and ids of the documents at ``rows`` of the index, in ascending order; all by default."""
        rows = np.arange(len(self.index)) if rows is None else np.sort(rows)
        frame, data, begins = -1, b"", np.zeros(0, dtype=np.int64)
        for row in rows:
            if self.index["frame"][row] != frame:
                frame = self.index["frame"][row]
                data = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[frame]), int(self.starts[frame + 1] - self.starts[frame])))
                first = int(np.searchsorted(self.index["frame"], frame))
                last = int(np.searchsorted(self.index["frame"], frame, side="right"))
                begins = np.append(0, np.cumsum(self.index["n_ids"][first:last])) * 4
            doc_id = int(self.index["doc_id"][row])
            yield None if doc_id == NULL_ID else doc_id, data[begins[row - first] : begins[row - first + 1]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``doc_id`` and ``text`` of ``docs`` to files in ascending doc_id order; return a table of the files.

    ``folder`` is a path or URI that all executors reach.  A task that runs again writes a new file, and the result
    (``shard``, ``path``, ``n_ids``) names only the files of tasks that succeeded.  Null ids come first, a null text is empty, rows
    that repeat an id are written each, and an empty table makes no files.
    """
    tokenizer, end = tokenizer_file(tokenizer), end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        encoder, writer, n_ids = shared_encoder(tokenizer), None, 0
        name = f"tokens-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                if writer is None:
                    files.create_dir(root)
                    writer = TokenFileWriter(files.open_output_stream(f"{root}/{name}", compression=None))
                ids = encoder.encode_batch([text.as_py()])[0] + end
                writer.add(doc_id, ids)
                n_ids += len(ids) // 4
        if writer is not None:
            writer.close()
            yield pa.record_batch([[TaskContext.get().partitionId()], [f"{folder}/{name}"], [n_ids]], ["shard", "path", "n_ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpointed(docs.mapInArrow(write, "shard long, path string, n_ids long"))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                files, name = pa.fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    found = [(doc_id, len(ids) // 4, zlib.crc32(ids)) for doc_id, ids in TokenFileReader(file).documents()]
                ends = start + np.cumsum([n for _, n, _ in found])
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                yield pa.record_batch([columns[0], pa.array(ends - [n for _, n, _ in found]), *columns[1:]], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file, so a single task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return starts.repartition(max(1, shards.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files in the shared checkpoint folder and read them back."""
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(table(spark, folder, "documents", "doc_id", "text"), target))
