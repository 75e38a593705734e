"""Token ids on disk as Arrow files of equal-length sequences, for training loaders.

Each file holds record batches with two fixed-size-list columns, ``ids`` and ``mask``. Every
sequence has the same length, so a reader maps the file and finds any sequence, or any stretch
of ids, by arithmetic and without copying. Documents follow one another in ascending id order;
only a file's last sequence is padded, with its mask false there.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.llm.chunks import blocks, text_column
from voltstar.llm.vocabularies import chunk_encoder, vocabulary_size

SEQUENCES_PER_BATCH = 256


class TokenFileWriter:
    """Cuts a run of ids into sequences and writes them to one file."""

    def __init__(self, path: str, length: int, item: pa.DataType):
        store, inner = pafs.FileSystem.from_uri(path)
        self._length, self._item, self._rest = length, item, np.zeros(0, item.to_pandas_dtype())
        self._schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._sink = store.open_output_stream(inner)
        self._file = pa.ipc.new_file(self._sink, self._schema)

    def _put(self, ids: np.ndarray, n_real: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self._length) for c in (ids, np.arange(len(ids)) < n_real)]
        self._file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self._schema))

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._rest, ids.astype(self._rest.dtype)])
        step = SEQUENCES_PER_BATCH * self._length
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self._put(ids[at : at + step], step)
        self._rest = ids[whole:]

    def close(self) -> None:
        if n := len(self._rest):
            self._put(np.pad(self._rest, (0, -n % self._length)), n)
        self._file.close()
        self._sink.close()


class TokenFile:
    """Random access to a written file; local files are memory-mapped."""

    def __init__(self, path: str):
        store, inner = pafs.FileSystem.from_uri(path)
        self._source = pa.memory_map(inner) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(inner)
        self._file = pa.ipc.open_file(self._source)
        self.length = self._file.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (a view of the file) and mask of one sequence."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        ids, mask = (c.slice(row, 1).flatten() for c in self._file.get_batch(batch).columns)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` of the file: a view where they lie in one batch."""
        step, parts = SEQUENCES_PER_BATCH * self.length, []
        for batch in range(start // step, (start + max(n, 1) - 1) // step + 1):
            flat = self._file.get_batch(batch).column(0).flatten().to_numpy()
            parts.append(flat[max(0, start - batch * step) : max(0, start + n - batch * step)])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def close(self) -> None:
        self._source.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Encode whole texts, add ``end_id`` to each, and write all ids under the URI ``folder``.

    Returns the index of the files, which is stored beside them: a row per input row with its
    id, ``file``, ``shard`` (files in ascending id order), ``file_start`` and ``n_tokens``.
    Null texts count as empty and hold the end id alone. Rows with equal ids are ordered by
    text, null ids come first, other columns are left out. An empty table gives an empty index.

    Every attempt of a task writes a file of its own name and the index names only those of
    finished tasks, so a task that runs again after a lost executor leaves at most a stray file.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    item = pa.uint16() if max(vocabulary_size(tokenizer) - 1, end_id) < 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, at, shard = chunk_encoder(tokenizer), None, 0, TaskContext.get().partitionId()
        path = f"{folder}/ids/{shard:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for first, texts in blocks(text_column(batch.column(1))):
                writer = writer or TokenFileWriter(path, length, item)
                ids, starts = encoder.ids(texts)
                writer.write(np.insert(ids, starts[1:], end_id))
                sizes = np.diff(starts) + 1
                begins = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([path] * len(texts)), pa.array([shard] * len(texts), pa.int32()), pa.array(begins, pa.int64()), pa.array(sizes, pa.int64())],
                    names=[id_column, "file", "shard", "file_start", "n_tokens"],
                )
        if writer:
            writer.close()

    _make_folder(f"{folder}/ids")
    ordered = docs.select(id_column, text_column_name).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column_name)
    index = ordered.mapInArrow(write, f"`{id_column}` {id_type}, file string, shard int, file_start long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def _make_folder(uri: str) -> None:
    store, path = pafs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Read every document's ids back from the files: a row per document with its id, ``start``
    (the ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (unsigned, over the
    ids as little-endian unsigned 32-bit integers)."""
    index = spark.read.parquet(f"{folder}/index")
    id_type = index.schema[id_column].dataType.simpleString()
    # One row per file, far fewer than documents.
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, opened = None, None
        for batch in batches:
            sums = []
            for file, start, n in zip(*(c.to_pylist() for c in batch.columns[1:4])):
                if file != path:
                    if opened:
                        opened.close()
                    path, opened = file, TokenFile(file)
                sums.append(zlib.crc32(opened.ids(start, n).astype("<u4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), batch.column(2), batch.column(3), pa.array(sums, pa.int64())], names=[id_column, "shard", "file_start", "n_tokens", "ids_crc32"])

    rows = index.select(id_column, "file", "file_start", "n_tokens", "shard").mapInArrow(read, f"`{id_column}` {id_type}, shard int, file_start long, n_tokens long, ids_crc32 long")
    return rows.join(files, "shard").select(id_column, (F.col("shard_start") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")
