"""Token ids of a corpus in Arrow files of equal-length sequences.

The ids of all documents, each closed by an end id, form one stream in document
order. Every file holds a run of that stream in the Arrow IPC file format:
record batches whose columns ``ids`` and ``mask`` are fixed-size lists. All
batches of a file but its last have the same number of rows, so sequence ``i``
lies at a computed place and a memory map gives it without a copy. The last
sequence of a file is filled up with zeros, which its mask leaves out.

Beside it lies an index of the same format with each document's place.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm.buffers import slices, text_bytes
from gridledger.llm.scratch import Scratch
from gridledger.llm.tokens import Encoder

SEQUENCE = 2048
ROWS = 256  # sequences in a record batch
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A reader of one Arrow file; local files are memory-mapped."""
    system, name = fs.FileSystem.from_uri(path)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


def sequence(reader: pa.ipc.RecordBatchFileReader, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``i`` of a file; the ids are a view of the file."""
    batch = reader.get_batch(i // ROWS)
    row = i % ROWS
    return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values.to_numpy(zero_copy_only=False)


class _Writer:
    """Cuts a stream of ids into record batches of one file."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self.length, self.dtype, self.rest, self.written = length, dtype, [], 0
        self.held = 0
        system, name = fs.FileSystem.from_uri(path)
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.out, self.schema)

    def add(self, ids: bytes) -> None:
        self.rest.append(ids)
        self.held += len(ids) // self.dtype.itemsize
        if self.held >= ROWS * self.length:
            self._flush(self.held // (ROWS * self.length) * ROWS)

    def _flush(self, rows: int) -> None:
        ids = np.frombuffer(b"".join(self.rest), dtype=self.dtype)
        used = ids[: rows * self.length]
        full = np.zeros(rows * self.length, dtype=self.dtype)
        full[: len(used)] = used
        mask = np.arange(len(full)) < len(used)
        for k in range(0, rows, ROWS):
            part = slice(k * self.length, (k + ROWS) * self.length)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), self.length) for x in (full, mask)]
            self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        self.rest, self.held = [ids[len(used) :].tobytes()], len(ids) - len(used)

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.file.close()
        self.out.close()


def write(
    docs: DataFrame, folder: str, model: str, end_id: int, length: int = SEQUENCE,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the ids of all texts, in ascending document order, to files under ``folder`` (a URI).

    ``model`` is the tokenizer file's content. Null texts count as empty and
    still get their end id; rows without an id come first; rows of one id stay
    together. Returns the list of files: ``part``, ``path``, ``index_path``,
    ``tokens``. Only listed files count: a repeated task leaves unlisted ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        name, writer, index, start = f"{folder}/{uuid.uuid4().hex}", None, [], 0
        for batch in slices(batches):
            if writer is None:
                system, local = fs.FileSystem.from_uri(folder)
                system.create_dir(local, recursive=True)
                writer = _Writer(f"{name}.ids.arrow", encoder.dtype, length)
            coded = [ids + end for ids in encoder.encode(text_bytes(batch.column(1)))]
            sizes = np.array([len(ids) // encoder.dtype.itemsize for ids in coded], dtype=np.int64)
            starts = start + np.cumsum(sizes) - sizes
            index.append(pa.record_batch([batch.column(0), pa.array(starts), pa.array(sizes)], schema=_INDEX))
            start += int(sizes.sum())
            for ids in coded:
                writer.add(ids)
        if writer is not None:
            writer.close()
            system, local = fs.FileSystem.from_uri(f"{name}.docs.arrow")
            with system.open_output_stream(local) as out, pa.ipc.new_file(out, _INDEX) as file:
                for batch in index:
                    file.write_batch(batch)
            row = [[TaskContext.get().partitionId()], [f"{name}.ids.arrow"], [f"{name}.docs.arrow"], [start]]
            yield pa.record_batch([pa.array(c) for c in row], names=["part", "path", "index_path", "tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "part long, path string, index_path string, tokens long")


def read(spark: SparkSession, files: DataFrame) -> DataFrame:
    """What the listed files hold: ``doc_id``, ``start`` in the whole stream, ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index_path, before in zip(*(batch.column(k).to_pylist() for k in range(3))):
                file, index = open_file(path), open_file(index_path)
                held, at, next_batch = np.zeros(0, dtype="<u4"), 0, 0  # ids from place ``at`` on
                for k in range(index.num_record_batches):
                    docs = index.get_batch(k)
                    starts, sizes = (docs.column(c).to_numpy() for c in (1, 2))
                    stop = int(starts[-1] + sizes[-1])
                    parts = [held[int(starts[0]) - at :]]
                    have = int(starts[0]) + len(parts[0])
                    while have < stop:
                        found = file.get_batch(next_batch)
                        parts.append(found.column(0).flatten().to_numpy().astype("<u4"))
                        have, next_batch = have + len(parts[-1]), next_batch + 1
                    held, at = np.concatenate(parts), int(starts[0])
                    sums = [zlib.crc32(held[s - at : s - at + n]) for s, n in zip(starts.tolist(), sizes.tolist())]
                    yield pa.record_batch(
                        [docs.column(0), pa.array(starts + before), docs.column(2), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    listed = files.select("path", "index_path", before.alias("before"))
    return listed.repartitionByRange(max(1, files.count()), "before").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def write_and_read(docs: DataFrame, model: str, end_id: int, length: int = SEQUENCE) -> DataFrame:
    """Write the files to a new shared folder and return what they hold."""
    spark = docs.sparkSession
    scratch = Scratch(spark)
    files = scratch.save(write(docs, f"{scratch.folder}/tokens", model, end_id, length))
    return read(spark, files)
