"""Short codes for vectors: one codebook entry for each part of a vector.

A vector's numbers become whole numbers and are cut into equal parts; every part position has a
codebook of typical parts, fitted by rounds of assigning and averaging. To find the nearest
entries, a task puts the distinct parts of its rows into a lexicographic trie. A node stands for
parts that begin alike and holds the distances from that beginning to all entries, so numbers
that parts share at the front are compared once. The trie is walked depth first, in slices of
leaves: only the path to the last leaf is kept from one slice to the next. A leaf takes the
smallest distance and adds its part, weighted by the number of rows that hold it.

Codebooks are small; only they and their sums leave the tasks, vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.llm.vectors import common_size, scaled_rows

BLOCK_NUMBERS = 1 << 21
"""Numbers of vectors that a task holds at a time."""
SLICE_LEAVES = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries of the distinct parts: those parts, how many rows hold each, its nearest
    entry, the squared distance, and for every row the place of its part.

    Of equally near entries the first wins. All numbers are whole.
    """
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    # Whether a row leaves the path of the row before it at this depth or above.
    opens = np.ones(ranked.shape, bool)
    opens[1:] = np.logical_or.accumulate(ranked[1:] != ranked[:-1], axis=1)
    first = np.flatnonzero(opens[:, -1])
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(opens[:, -1]) - 1
    leaves, opens = ranked[first], opens[first]
    nearest, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    path = [np.zeros((1, len(entries)), np.int64)] * (parts.shape[1] + 1)
    for low in range(0, len(leaves), SLICE_LEAVES):
        leaf, open_ = leaves[low : low + SLICE_LEAVES], opens[low : low + SLICE_LEAVES]
        above, parent = path[0], np.zeros(len(leaf), np.int64)
        for depth in range(parts.shape[1]):
            new = open_[:, depth]
            here = above[parent[new]] + (leaf[new, depth, None] - entries[:, depth]) ** 2
            # Node 0 is the one on the path that the slice before left open.
            above, parent = np.vstack([path[depth + 1], here]), np.cumsum(new)
            path[depth + 1] = above[-1:]
        nearest[low : low + len(leaf)] = here.argmin(axis=1)
        distance[low : low + len(leaf)] = here.min(axis=1)
    return leaves, np.diff(np.append(first, len(parts))), nearest, distance, place


def _blocks(batches: Iterator[pa.RecordBatch], column: int, size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each batch, a bounded number at a time, with their whole numbers."""
    rows = max(1, BLOCK_NUMBERS // max(size, 1))
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            places, values = scaled_rows(part.column(column), size, scale)
            yield part.take(pa.array(places)), values


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> np.ndarray:
    """Codebooks of all part positions, as whole numbers by position, entry and place in the part.

    The codebooks start from the vectors with the smallest ids. Each round assigns every part to
    its nearest entry and replaces each entry that has any by the rounded-down mean of its parts.
    Rows are used as in ``encode_vectors``. With fewer vectors than ``entries`` there are fewer
    entries, without any there are none.
    """
    size = common_size(vectors, vector_column)
    if size % parts:
        raise ValueError(f"vectors of {size} numbers can't be cut into {parts} equal parts")
    width = size // parts
    rows = vectors.select(F.col(vector_column).alias("vector"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _blocks(batches, 1, size, scale):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(values), pa.list_(pa.int64()))], names=["id", "vector"])

    id_type = vectors.schema[id_column].dataType.simpleString()
    whole = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).mapInArrow(usable, f"id {id_type}, vector array<long>")
    chosen = whole.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in chosen], np.int64).reshape(len(chosen), parts, width).transpose(1, 0, 2).copy()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, values in _blocks(batches, 0, size, scale):
            for p in range(parts if len(values) else 0):
                leaves, weights, nearest, _, _ = nearest_entries(values[:, p * width : (p + 1) * width], books[p])
                np.add.at(sums[p], nearest, leaves * weights[:, None])
                np.add.at(counts[p], nearest, weights)
        used = np.nonzero(counts)
        totals = [pa.array(used[0], pa.int32()), pa.array(used[1], pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(totals, names=["part", "entry", "n", "total"])

    for _ in range(rounds if len(chosen) else 0):
        sums = rows.mapInArrow(add, "part int, entry int, n long, total array<long>").select("part", "entry", "n", F.posexplode("total").alias("place", "sum"))
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(20,0)")).alias("total"))
        moved = books.copy()
        for r in sums.collect():  # one row for each number of the codebooks
            moved[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
        books = moved
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 256, vector_column: str = "embedding") -> DataFrame:
    """The rows without their vectors, with ``code`` (the number of the nearest entry for each
    part) and ``error`` (the squared distances to those entries, added up).

    ``scale`` is the one the codebooks were fitted with. Vectors that are null, hold null or
    non-finite numbers or have another length than the codebooks are left out. Every other row
    counts, also one that repeats an id. Columns named ``code`` or ``error`` are replaced.
    """
    parts, n_entries, width = codebooks.shape
    kept = [c for c in vectors.columns if c not in (vector_column, "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _blocks(batches, len(kept), parts * width, scale):
            codes, errors = np.zeros((len(values), parts), np.int32), np.zeros(len(values), np.int64)
            for p in range(parts if len(values) else 0):
                _, _, nearest, distance, place = nearest_entries(values[:, p * width : (p + 1) * width], codebooks[p])
                codes[:, p], errors = nearest[place], errors + distance[place]
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(errors)], names=[*kept, "code", "error"])

    shape = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in kept) + "code array<int>, error long"
    rows = vectors.select(*(F.col(f"`{c}`") for c in kept), vector_column)
    return (rows if n_entries else rows.limit(0)).mapInArrow(encode, shape)
