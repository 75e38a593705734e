"""Removal of long passages that an earlier document already has.

A window is a run of ``WINDOW`` consecutive words. Windows of one document that start in a
document with a smaller id are removed, word by word; everything is judged on the input.

Grouping every window of a corpus would move many times its size, so a count-min sketch tells
first which windows may repeat. Every document enters each of its windows' cells once. A task
counts the cells of its documents in saturating counters, in rows of different hashes, and the
tasks' sketches are added up range by range over the cluster. A window's estimate is its smallest
counter; it can only be too high, so windows estimated at one document are unique and are left
out without loss. The sketch is as wide as a multiple of the number of cells, whatever the
corpus's size, and holds only counters that are in use. The second pass groups exactly those
windows that were estimated to repeat.

Overlapping windows mostly share a cell: it comes from the smallest hash of any half-length run
inside the window, which is the same wherever that window occurs. Copies of a whole text are told
by a hash of it and don't enter the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltstar.llm.chunks import blocks, text_bytes, text_column
from voltstar.llm.words import BLOCK_BYTES, complete_runs, run_hashes, word_hashes, word_places
from voltstar.session import fresh_dir

WINDOW = 50
CELL_BITS = 40
SKETCH_ROWS = 2
SKETCH_WIDTH = 8
"""Counters per cell and row; a unique window shares both of its counters in about 1 of 70 cases."""
RANGE = 1 << 20
"""Counters of a row that are added up together."""
TASK_CELLS = 1 << 22
"""Cells that a task counts before it passes its sketch on."""

_LAST_ID = (1 << 63) - 1


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of every ``reach`` consecutive values."""
    span = 1
    while 2 * span <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (reach - span)], values[reach - span :]) if reach > span else values


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All word hashes and where each text's words start; for each whole window the number of
    its first word among all, and its text's number and its cell as one number."""
    words, starts = word_hashes(texts)
    at = np.flatnonzero(complete_runs(starts, window))
    if not len(at):
        return words, starts, at, np.zeros(0, np.uint64)
    half = (window + 1) // 2
    cells = _smallest_in_reach(run_hashes(words, half), window - half + 1)[at] >> np.uint64(64 - CELL_BITS)
    text = np.searchsorted(starts, at, "right") - 1
    return words, starts, at, (text.astype(np.uint64) << np.uint64(CELL_BITS)) | cells


def _cell_numbers(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def _copies(keyed: DataFrame) -> DataFrame:
    """The documents whose whole text a document with a smaller id has too: ``id``, ``version``."""
    ids = keyed.select("id", "version", F.hash("text").alias("check"))
    first = ids.groupBy("version", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    return ids.join(first, ["version", "check"]).where("first_id < id").select("id", "version").distinct()


def _repeated_windows(keyed: DataFrame, copies: DataFrame, folder: str, window: int) -> DataFrame:
    """For each document that isn't a copy, its cells that are estimated to repeat: ``id``,
    ``version``, ``cells``."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(text_column(batch.column(2)), BLOCK_BYTES):
                keys = np.unique(_windows(texts, window)[3])
                text = pa.array(first + (keys >> np.uint64(CELL_BITS)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(text), batch.column(1).take(text), pa.array(_cell_numbers(keys))], names=["id", "version", "cell"])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    cells = stored(keyed.select("id", "version", "text").mapInArrow(enter, "id long, version long, cell long"), "cells")
    width = 1 << max(0, SKETCH_WIDTH * cells.count() - 1).bit_length()
    # Stored, so that Spark can split the cells of a frequent counter in the joins.
    crowded = stored(crowded_columns(cells, width), "crowded")
    suspects = cells
    for row in range(SKETCH_ROWS):
        counters = crowded.where(F.col("row") == row).select(F.col("at").alias(f"at{row}"))
        suspects = suspects.join(counters, sketch_column(F.col("cell"), row, width) == F.col(f"at{row}"), "left_semi")
    return stored(suspects.groupBy("id", "version").agg(F.collect_list("cell").alias("cells")).join(copies, ["id", "version"], "left_anti"), "repeated")


def sketch_column(cell: Column, row: int, width: int) -> Column:
    """The counter of a cell in a row of the sketch; ``width`` is a power of two."""
    return F.xxhash64(cell, F.lit(row)).bitwiseAND(F.lit(width - 1))


def crowded_columns(cells: DataFrame, width: int) -> DataFrame:
    """The counters that reach two, as (``row``, ``at``), of a sketch of all rows' ``cell``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's counters that are in use, a row for each range; those above one come twice."""
        held: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if held and (batch is None or sum(h.shape[1] for h in held) >= TASK_CELLS):
                for row, columns in enumerate(np.concatenate(held, axis=1)):
                    at, n = np.unique(columns, return_counts=True)
                    at = np.repeat(at, np.minimum(n, 2))
                    first = np.flatnonzero(np.diff(at // RANGE, prepend=-1))
                    inside = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), pa.array((at % RANGE).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), row, np.int32)), pa.array(at[first] // RANGE), inside], names=["row", "range", "inside"])
                held = []

    def add(key: tuple, sketches: pa.Table) -> pa.Table:
        row, number = (k.as_py() for k in key)
        total = np.bincount(sketches["inside"].combine_chunks().flatten().to_numpy(), minlength=1)
        at = np.flatnonzero(total > 1) + number * RANGE
        return pa.table([pa.array(np.full(len(at), row, np.int32)), pa.array(at)], names=["row", "at"])

    columns = [sketch_column(F.col("cell"), row, width).alias(f"at{row}") for row in range(SKETCH_ROWS)]
    sketches = cells.select(*columns).mapInArrow(count, "row int, range long, inside array<int>")
    return sketches.groupBy("row", "range").applyInArrow(add, "row int, at long")


def _covered_windows(keyed: DataFrame, repeated: DataFrame, folder: str, window: int) -> DataFrame:
    """For each document the first words ``at`` of windows that an earlier document also has.

    A window that a document holds more than once is one row with all its places.
    """

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(text_column(batch.column(2)), BLOCK_BYTES):
                cells = batch.column(3).slice(first, len(texts))
                owner = np.repeat(np.arange(len(texts)), np.diff(cells.offsets.to_numpy()))
                wanted = (owner.astype(np.uint64) << np.uint64(CELL_BITS)) | cells.flatten().to_numpy().astype(np.uint64)
                words, starts, at, keys = _windows(texts, window)
                kept = np.isin(keys, wanted)
                at, text = at[kept], (keys[kept] >> np.uint64(CELL_BITS)).astype(np.int64)
                marks, marks2 = (run_hashes(words, window, seed)[at] for seed in (1, 2))
                order = np.lexsort((marks2, marks, text))
                at, text, marks, marks2 = (x[order] for x in (at, text, marks, marks2))
                new = np.ones(len(at), bool)
                new[1:] = (text[1:] != text[:-1]) | (marks[1:] != marks[:-1]) | (marks2[1:] != marks2[:-1])
                row = np.flatnonzero(new)
                places = pa.ListArray.from_arrays(pa.array(np.append(row, len(at)).astype(np.int32)), pa.array((at - starts[text]).astype(np.int32)))
                owners = pa.array(first + text[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[row].view(np.int64)), pa.array((marks2[row] >> np.uint64(33)).astype(np.int32)), batch.column(0).take(owners), batch.column(1).take(owners), places],
                    names=["mark", "mark2", "id", "version", "at"],
                )

    suspects = keyed.join(repeated, ["id", "version"]).select("id", "version", "text", "cells")
    suspects.mapInArrow(exact, "mark long, mark2 int, id long, version long, at array<int>").write.parquet(f"{folder}/windows")
    windows = keyed.sparkSession.read.parquet(f"{folder}/windows")
    # Both sides are stored, so that Spark can split the places of a frequent passage in the join.
    earliest = windows.groupBy("mark", "mark2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    earliest.write.parquet(f"{folder}/earliest")
    earliest = keyed.sparkSession.read.parquet(f"{folder}/earliest")
    return windows.join(earliest, ["mark", "mark2"]).where("first_id < id").groupBy("id", "version").agg(F.flatten(F.collect_list("at")).alias("at"))


def _without(texts: pa.Array, at: pa.ListArray, copied: pa.BooleanArray, window: int, layout: bool) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's number of words and of removed words, and what is kept of it, given the first
    words of the windows to remove, or that the whole text is a copy."""
    raw, starts = text_bytes(texts)
    inside, begins, words = word_places(texts)
    n_words = np.diff(words)
    whole = pc.fill_null(copied, False).to_numpy(zero_copy_only=False) & (n_words >= window)
    first = at.flatten().to_numpy() + np.repeat(words[:-1], pc.fill_null(pc.list_value_length(at), 0).to_numpy())
    edges = np.zeros(len(begins) + 1, np.int32)
    for places, change in ((first, 1), (first + window, -1), (words[:-1][whole], 1), (words[1:][whole], -1)):
        np.add.at(edges, places, change)
    gone = np.cumsum(edges[:-1]) > 0
    if layout:  # a removed word takes all up to the next one along, a copy everything
        low, high = begins.copy(), np.append(begins[1:], len(raw))[: len(begins)]
        low[words[:-1][whole]] = starts[:-1][whole]
        high[words[1:][n_words > 0] - 1] = starts[1:][n_words > 0]
        change = np.zeros(len(raw) + 1, np.int8)
        np.add.at(change, low[gone], 1)
        np.add.at(change, high[gone], -1)
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    else:  # letters of kept words, and a blank before all but a text's first
        kept = inside
        if len(begins):
            kept[begins[0] :] &= np.repeat(~gone, np.diff(begins, append=len(raw)))
        stays = np.flatnonzero(~gone)
        text = np.searchsorted(words, stays, "right")
        blanks = begins[stays[1:][text[1:] == text[:-1]]] - 1
        raw = raw.copy()
        raw[blanks], kept[blanks] = 0x20, True
    sizes = [np.count_nonzero(kept[b:e]) for b, e in zip(starts[:-1].tolist(), starts[1:].tolist())]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words])
    return n_words, n_removed, pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(raw[kept]))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, layout: bool = False, carry: list[str] | None = None, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_removed`` and the ``kept`` text.

    Kept words are joined by one blank or, with ``layout``, keep the white space around them.
    Texts are compared whole and by exact bytes. Null texts have no words and an empty kept
    text; of copies of a document, the one with the smallest id stays; rows that repeat an id
    count as one document and never remove one another's text; null ids count as larger than
    any other. Columns named in ``carry`` come back in a struct ``carried``, where no name can
    clash; others are left out. Ids are whole numbers.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    folder = fresh_dir(docs.sparkSession, "passages")
    text = F.coalesce(F.col(text_column_name), F.lit(""))
    keyed = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.xxhash64(text).alias("version"),  # tells texts apart
        text.alias("text"),
        F.struct(*(carry or [F.lit(None).cast("boolean").alias("nothing")])).alias("carried"),
    )
    copies = _copies(keyed)
    copies.write.parquet(f"{folder}/copies")
    copies = docs.sparkSession.read.parquet(f"{folder}/copies")
    covered = _covered_windows(keyed, _repeated_windows(keyed, copies, folder, window), folder, window)
    removed = covered.withColumn("copied", F.lit(False)).union(copies.select("id", "version", F.lit(None).cast("array<int>"), F.lit(True)))

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(text_column(batch.column(1))):
                n_words, n_removed, kept = _without(texts, *(batch.column(c).slice(first, len(texts)) for c in (2, 3)), window, layout)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(n_words), pa.array(n_removed), kept, batch.column(4).slice(first, len(texts))],
                    names=["id", "n_words", "n_removed", "kept", "carried"],
                )

    rows = keyed.join(removed, ["id", "version"], "left").select("id", "text", "at", "copied", "carried")
    trimmed = rows.mapInArrow(trim, StructType.fromDDL("id long, n_words long, n_removed long, kept string").add(rows.schema["carried"]))
    own_id = F.when(F.col("id") != _LAST_ID, F.col("id")).cast(id_type).alias(id_column)
    return trimmed.select(own_id, "n_words", "n_removed", "kept", *(["carried"] if carry else []))
