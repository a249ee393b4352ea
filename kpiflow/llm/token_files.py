"""Token files made of independent zstandard frames with a seek table.

Layout of a file, readable by any zstandard tool as one stream:

* data frames, each holding the ids of some whole documents (little-endian, 2 or 4 bytes each);
* a skippable frame with the document index: an Arrow table of document id, frame, first id in
  the frame and number of ids;
* the seek table of the public seekable format: per frame its compressed size, its size and the
  low 32 bits of its XXH64 checksum, then the number of frames and the magic number.

Documents are spread over files by ranges of their ids, so the files in order hold the documents
in ascending order (nulls first, equal ids by text). Null and empty texts hold the end id only.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm import tokens, words

SKIPPABLE_INDEX, SKIPPABLE_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1_000_000


class TokenFileWriter:
    """Writes one file; documents come with :meth:`add`, the tables with :meth:`close`."""

    def __init__(self, out, width: int, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.out, self.kind, self.frame_bytes = out, np.dtype(f"<u{width}"), frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int, int]] = []
        self.index: list[tuple[object, int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, document: object, ids: np.ndarray) -> None:
        data = ids.astype(self.kind).tobytes()
        self.index.append((document, len(self.frames), self.size // self.kind.itemsize, len(ids)))
        self.waiting.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self._flush()

    def _flush(self) -> None:
        data = b"".join(self.waiting)
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self, kind: pa.DataType) -> None:
        if self.waiting:
            self._flush()
        columns = list(zip(*self.index)) or [[]] * 4
        table = pa.table([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])],
                         ["document", "frame", "first", "n_tokens"],
                         metadata={"width": str(self.kind.itemsize)})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        index = self.compressor.compress(sink.getvalue())
        self.out.write(struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index)
        seek = b"".join(struct.pack("<III", *f) for f in [*self.frames, (len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)])
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(seek) + 9) + seek)
        self.out.write(struct.pack("<IBI", len(self.frames) + 1, 0x80, SEEKABLE))


class TokenFile:
    """Reads one file; only the tables and the frames asked for are read and decompressed."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2)
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        source.seek(size - 9 - 12 * count)
        self.frames = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.begins = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        source.seek(int(self.begins[-1]) + 8)
        packed = source.read(int(self.frames[-1, 0]) - 8)
        with pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(packed)) as stream:
            self.index = stream.read_all()
        self.kind = np.dtype(f"<u{self.index.schema.metadata[b'width'].decode()}")

    def frame(self, number: int) -> np.ndarray:
        packed, size, checksum = self.frames[number].tolist()
        self.source.seek(int(self.begins[number]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(data, self.kind)

    def documents(self, wanted: set | None = None) -> Iterator[tuple[object, np.ndarray]]:
        """Id and token ids of the wanted documents, by default of all, in file order."""
        at, data = -1, None
        for document, frame, first, count in zip(*(self.index.column(i).to_pylist() for i in range(4))):
            if wanted is None or document in wanted:
                if frame != at:
                    at, data = frame, self.frame(frame)
                yield document, data[first:first + count]


def write_token_files(docs: DataFrame, folder: str, *, vocabulary: str | None = None, doc_id: str = "doc_id",
                      text: str = "text", end: int = 2) -> DataFrame:
    """Write the documents' token ids into ``folder``; returns one row per file, in document order.

    Columns: ``part``, ``path``, ``n_docs``, ``n_tokens`` and ``start`` (ids in all files before it).
    ``folder`` is a URI or path on storage that all executors share. Each attempt of a task writes a
    file under a name of its own, and only the files of successful attempts are listed.
    """
    content = tokens.vocabulary(vocabulary)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(content)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        part, writer, count = TaskContext.get().partitionId(), None, 0
        store, base = fs.FileSystem.from_uri(folder)
        path = f"part-{part:05d}-{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if writer is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{path}", compression=None)
                writer, kind = TokenFileWriter(out, width), batch.schema.field(0).type
            for low, high in words.steps(batch.column(1)):
                ids, bounds = encoder.encode(*words.text_buffer(batch.column(1).slice(low, high - low)), end)
                for document, a, b in zip(batch.column(0).slice(low, high - low).to_pylist(), bounds, bounds[1:]):
                    writer.add(document, ids[a:b])
                count += len(ids)
        if writer is not None:
            writer.close(kind)
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(writer.index)], "n_tokens": [count]})

    files = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(run, "part bigint, path string, n_docs bigint, n_tokens bigint").collect())
    listed, start = [], 0
    for f in sorted(files):
        listed.append((f.part, f"{folder.rstrip('/')}/{f.path}", f.n_docs, f.n_tokens, start))
        start += f.n_tokens
    return docs.sparkSession.createDataFrame(listed, "part bigint, path string, n_docs bigint, n_tokens bigint, start bigint")


def read_token_files(spark: SparkSession, files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """All documents of the listed files: ``doc_id``, ``start`` (ids before it in all files) and ``ids``
    (little-endian unsigned 32-bit). Checksums are verified; a damaged frame raises an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                start, held, size = row["start"], ([], [], []), 0
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    for document, ids in file.documents():
                        for column, value in zip(held, (document, start, ids.astype("<u4").tobytes())):
                            column.append(value)
                        start, size = start + len(ids), size + 4 * len(ids)
                        if size > words.STEP_BYTES:
                            yield out(held, file)
                            held, size = ([], [], []), 0
                    yield out(held, file)

    def out(held: tuple[list, list, list], file: TokenFile) -> pa.RecordBatch:
        kinds = file.index.schema.field(0).type, pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(held, kinds)], names=["doc_id", "start", "ids"])

    rows = files.select("path", "start").collect()  # one short row per file
    parts = spark.sparkContext.parallelize(rows, max(1, len(rows)))
    return spark.createDataFrame(parts, "path string, start bigint").mapInArrow(run, f"doc_id {id_type}, start bigint, ids binary")
