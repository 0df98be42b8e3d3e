"""Token ids in Arrow files of equal-length sequences, readable in place at any position.

Each file is an Arrow IPC file whose record batches hold two fixed-size-list columns: ``tokens``
and ``mask`` (false on the padding of the file's last sequence). Sequence ``i`` lies at a computed
place in an uncompressed buffer, so a reader maps the file and takes slices without copying. Files
follow each other in ascending doc_id order, and a table tells where each document starts.
"""

from __future__ import annotations

import uuid
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored
from exemeta.llm.tokens import encoder, in_parts
from exemeta.session import new_work_dir

#: Sequences in a record batch.
BATCH = 256


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    found, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found), path


class _Writer:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, stream, dtype: np.dtype, length: int):
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out, self.length, self.dtype = pa.ipc.new_file(stream, self.schema), length, dtype
        self.waiting, self.n_waiting = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.length * BATCH:
            self._flush(self.n_waiting // (self.length * BATCH) * self.length * BATCH)

    def _flush(self, n: int) -> None:
        every = np.concatenate(self.waiting)
        for i in range(0, n, self.length * BATCH):
            part = every[i:min(n, i + self.length * BATCH)]
            full = -(-len(part) // self.length) * self.length
            tokens = np.zeros(full, self.dtype)
            tokens[:len(part)] = part
            arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                      for x in (tokens, np.arange(full) < len(part))]
            self.out.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))
        self.waiting, self.n_waiting = [every[n:]], len(every) - n

    def close(self) -> None:
        if self.n_waiting:
            self._flush(self.n_waiting)
        self.out.close()


def _write(batches, root: str, length: int, path: str | None):
    """Write this task's documents to one file; rows (part, file, doc_id, start, n_tokens).

    Every attempt writes a file of its own, and only a finished attempt's rows name it.
    """
    enc, part, start, writer = encoder(path), TaskContext.get().partitionId(), 0, None
    store, folder = _store(root)
    name = f"tokens-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
    try:
        for batch in in_parts(batches):
            if writer is None and len(batch):
                store.create_dir(folder, recursive=True)
                sink = store.open_output_stream(f"{folder}/{name}")
                writer = _Writer(sink, enc.dtype, length)
            counts = []
            for text in batch.column(1):
                ids = enc.encode(text.as_py())
                counts.append(len(ids))
                writer.add(ids)
            ends = start + np.cumsum(counts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(batch), pa.int32()), pa.array([name] * len(batch)), batch.column(0),
                 pa.array(ends - counts, pa.int64()), pa.array(counts, pa.int64())],
                ["part", "file", "doc_id", "start", "n_tokens"])
            start = int(ends[-1]) if len(ends) else start
    finally:
        if writer is not None:
            writer.close()
            sink.close()


def write_token_files(docs: DataFrame, root: str, length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` into Arrow files under ``root`` and return the table of documents.

    Columns: part, file, doc_id, start (tokens before it in its file) and n_tokens (with the end
    id). A null text holds only the end id; repeated rows are written as often as they occur; an
    empty table writes no file. The only shuffle sorts the documents by id.
    """
    ship(docs.sparkSession)
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(rows.mapInArrow(partial(_write, root=root, length=length, path=tokenizer),
                                  "part int, file string, doc_id long, start long, n_tokens long"), "token-index")


class TokenFile:
    """Random access to one file's ids."""

    def __init__(self, uri: str):
        store, path = _store(uri)
        self.file = pa.ipc.open_file(store.open_input_file(path))
        self.length = self.file.schema.field("tokens").type.list_size
        self._at, self._values = -1, None

    def _batch(self, i: int) -> np.ndarray:
        if i != self._at:
            self._at, self._values = i, self.file.get_batch(i).column(0).flatten().to_numpy()
        return self._values

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start``; a view of the file where they lie in one batch."""
        size, out = self.length * BATCH, []
        while n > 0:
            values = self._batch(start // size)[start % size:start % size + n]
            out.append(values)
            start, n = start + len(values), n - len(values)
        return out[0] if len(out) == 1 else np.concatenate(out)


@lru_cache(maxsize=4)
def _opened(uri: str) -> TokenFile:
    return TokenFile(uri)


def _read(batches, root: str):
    for batch in batches:
        for i in range(0, len(batch), 1000):
            rows = batch.slice(i, 1000)
            ids = [_opened(f"{root}/{f}").tokens(s, n).astype("<u4").tobytes()
                   for f, s, n in zip(*(rows.column(c).to_pylist() for c in (1, 3, 4)), strict=True)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in (0, 2, 3, 4)), pa.array(ids, pa.binary())],
                                             ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(index: DataFrame, root: str) -> DataFrame:
    """The documents of ``index`` with their ids (little-endian 32-bit), read from the files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file, so one task orders them whatever the number of documents.
    base = stored(files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")), "token-bases")
    read = index.mapInArrow(partial(_read, root=root), "part int, doc_id long, start long, n_tokens long, ids binary")
    return read.join(base, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    root = new_work_dir(spark, "token-files")
    found = read_token_files(write_token_files(documents(spark, folder), root), root)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
