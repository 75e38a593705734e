"""Exact largest inner products of whole numbers, by a bit-sliced index.

A block of vectors is kept as slices: one bitmap for each of the leading bits of each number,
with one bit for each row. A query's scores for the whole block come from bitmap arithmetic: the
slices are taken as often as the bits of the query's numbers say and added up column by column
by full adders, which gives the slices of the sums. Walking from the most significant slice
down finds the k-th largest sum without looking at single rows. The bits left out of the slices
can change a sum only by a known amount, so all rows that may belong to the result are among
those that reach the k-th sum less that amount. These few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstar.llm.vectors import ROWS, common_size, scaled_rows

BLOCK_ROWS = 16_384
"""Vectors aimed at per index block."""
TURN_ROWS = 2048
"""Queries aimed at per task."""
SLICES = 6
"""Leading bits of each number that are kept as bitmaps."""


class SlicedBlock:
    """The index of one block of vectors with whole numbers."""

    def __init__(self, values: np.ndarray, slices: int = SLICES):
        self.values = values
        offsets = values - values.min(axis=0, initial=0)
        bits = int(offsets.max(initial=0)).bit_length()
        self.dropped, kept = max(0, bits - slices), min(bits, slices)
        padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
        padded[:, : len(values)] = (offsets >> self.dropped).T
        plain = np.stack([self._packed(padded >> bit & 1) for bit in range(kept)], axis=1) if kept else np.zeros((values.shape[1], 0, padded.shape[1] // 64), np.uint64)
        self.slices = np.stack([plain, ~plain])
        """By sign of the query's number, dimension and bit. A negative number takes the
        complement, which turns its product into a constant less a positive one."""
        self.rows = self._packed((np.arange(padded.shape[1]) < len(values))[None])[0]

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.astype(bool), axis=-1, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """The slices of all rows' sums, least significant first."""
        sign, size = (query < 0).astype(int), np.abs(query)
        columns: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> shift & 1)
            for bit in range(self.slices.shape[2]):
                columns.setdefault(shift + bit, []).append(self.slices[sign[used], used, bit])
        out, column = [], 0
        while columns:
            parts = columns.pop(column, None)
            if parts is None:
                out.append(np.zeros_like(self.rows))
            else:
                rest, carries = np.concatenate(parts), columns.setdefault(column + 1, [])
                while len(rest) > 1:
                    # Three bitmaps (or the last two) become their sum here and a carry in the next column.
                    n = max(1, len(rest) // 3)
                    a, b, c = rest[:n], rest[n : 2 * n], rest[2 * n : 3 * n]
                    half = a ^ b
                    if len(c):
                        carries.append(a & b | half & c)
                        half ^= c
                    else:
                        carries.append(a & b)
                    rest = np.concatenate([half, rest[3 * n :]])
                out.append(rest[0] if len(rest) else np.zeros_like(self.rows))
                if not carries:
                    del columns[column + 1]
            column += 1
        return out

    def best(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Places of all rows that can be among the ``k`` with the largest inner product.

        ``own`` holds places that take no part. Rows that tie with the last one are included.
        """
        rows = self.rows.copy()
        for place in own:
            rows[place // 64] &= ~np.uint64(1 << int(place % 64))
        if np.bitwise_count(rows).sum() > k:
            sums = self.sums(query)
            level, tied, wanted = 0, rows, k
            for bit in range(len(sums) - 1, -1, -1):
                high = tied & sums[bit]
                n = int(np.bitwise_count(high).sum())
                if n >= wanted:
                    level, tied = level + (1 << bit), high
                else:
                    wanted, tied = wanted - n, tied & ~sums[bit]
            missing = int(np.abs(query).sum()) * ((1 << self.dropped) - 1)
            least = max(0, level - (missing >> self.dropped))
            above, equal = np.zeros_like(rows), rows
            for bit in range(len(sums) - 1, -1, -1):
                if least >> bit & 1:
                    equal = equal & sums[bit]
                else:
                    above, equal = above | equal & sums[bit], equal & ~sums[bit]
            rows = above | equal
        return np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))


def _one_per_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids, each once, with the smallest of its vectors."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*values.T[::-1], ids])
    first = np.append(True, np.diff(ids[order]) != 0)[: len(ids)]
    return ids[order][first], values[order][first]


def search_exactly(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query, its own id left out.

    Numbers ``x`` count as ``floor(scale * x)``, so scores are whole. Returns ``query_id``,
    ``rank`` from 1, the found id under ``id_column``, and ``score``; ties go to the smaller id.
    With fewer than ``k`` candidates all are returned. Both inputs have the same two columns.

    Vectors that are null, hold null or non-finite numbers or have another length than most take
    no part; zero vectors do. Rows that repeat an id count once, with the smallest vector; rows
    without an id are left out. Vectors and queries are dealt into blocks by their ids, and each
    pair of blocks is a task of its own, however many rows are equal.
    """
    size = common_size(vectors, vector_column)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                places, values = scaled_rows(part.column(1), size, scale)
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * size)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(places)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], names=["id", "vector"])

    def rows(table: DataFrame) -> DataFrame:
        return table.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))

    n_blocks, n_turns = (max(1, -(-rows(t).count() // n)) for t, n in ((vectors, BLOCK_ROWS), (queries, TURN_ROWS)))
    indexed, asked = (rows(t).mapInArrow(whole, "id long, vector array<long>") for t in (vectors, queries))
    block, turn = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (n_blocks, n_turns))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        (query_ids, asked), (ids, values) = (_one_per_id(t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)) for t in (left, right))
        found = [(np.zeros(0, np.int64),) * 3]
        index = SlicedBlock(values) if len(ids) and len(query_ids) else None
        for query_id, query in zip(query_ids, asked) if index else ():
            own = np.searchsorted(ids, query_id)
            at = index.best(query, k, [own] if own < len(ids) and ids[own] == query_id else [])
            scores = values[at] @ query
            top = np.lexsort([ids[at], -scores])[:k]
            found.append((np.full(len(top), query_id), ids[at][top], scores[top]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "score"])

    left = asked.select("*", turn.alias("turn"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")).groupBy("block", "turn")
    right = indexed.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_turns - 1))).alias("turn")).groupBy("block", "turn")
    hits = left.cogroup(right).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    id_type = vectors.schema[id_column].dataType.simpleString()
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query_id").cast(id_type).alias("query_id"), "rank", F.col("id").cast(id_type).alias(id_column), "score")
