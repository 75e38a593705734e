"""Exact k-means over whole numbers that skips most distance computations.

Every vector remembers its centroid, the second nearest one and two bounds: how far its own
centroid is at most, and how far all others are at least. Centroids move little from round to
round, so the bounds, widened by those moves, settle most vectors without a distance. For the
others the search starts at the closer of the two remembered centroids and goes through that
one's neighbours in order of distance. A centroid matters only inside a ball around the start,
whose radius is the distance to the start plus the distance to the second nearest found so far;
each find shrinks it. Bounds are floating-point numbers, rounded outwards; whatever they leave
is compared by squared distances in whole numbers, so the result is that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.llm.vectors import ROWS, common_size, scaled_rows
from voltstar.session import fresh_dir

UP, DOWN = 1 + 1e-9, 1 - 1e-9
FAR = 1 << 62
"""Squared distance to a centroid that isn't known yet."""


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray
    """Whole numbers, one row for each centroid."""
    order: np.ndarray
    """For each centroid the others, nearest first."""
    gaps: np.ndarray
    """Their distances from it, rounded down."""
    moves: np.ndarray
    """How far each has moved since the round before, rounded up."""

    @classmethod
    def of(cls, points: np.ndarray, before: np.ndarray | None = None) -> Centroids:
        apart = np.sqrt(np.array([_squares(points, p) for p in points], dtype=float).reshape(len(points), -1))
        np.fill_diagonal(apart, -1)  # keeps each centroid first in its own list, where it is cut off
        order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        moves = np.zeros(len(points)) if before is None else np.sqrt(_squares(points, before).astype(float)) * UP
        return cls(points, order, np.take_along_axis(apart, order, axis=1) * DOWN, moves)


@dataclass
class Clusters:
    """A finished clustering: ``rows`` with the id, ``cluster`` and ``distance`` (squared) of every
    vector, and the final ``centroids``, one list of whole numbers for each cluster."""

    rows: DataFrame
    centroids: list[list[int]]


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((points - others) ** 2).sum(axis=1)


def _search(points: np.ndarray, first: np.ndarray, second: np.ndarray, c: Centroids) -> tuple[np.ndarray, ...]:
    """Nearest and second nearest centroid of each point with their squared distances."""
    near, far = _squares(points, c.points[first]), np.where(first == second, FAR, _squares(points, c.points[second]))
    swap = (far < near) | ((far == near) & (second < first))
    best, other = np.where(swap, second, first), np.where(swap, first, second)
    near, far = np.where(swap, far, near), np.where(swap, near, far)
    start, known, offset = best.copy(), other.copy(), np.sqrt(near) * UP
    for centre in np.unique(start):
        at = np.flatnonzero(start == centre)
        for number, gap in zip(c.order[centre], c.gaps[centre]):
            at = at[gap <= offset[at] + np.sqrt(far[at]) * UP]
            if not len(at):
                break
            new = at[known[at] != number]
            distance = _squares(points[new], c.points[number])
            closer = (distance < near[new]) | ((distance == near[new]) & (number < best[new]))
            won, between = new[closer], ~closer & (distance < far[new])
            other[won], far[won] = best[won], near[won]
            best[won], near[won] = number, distance[closer]
            other[new[between]], far[new[between]] = number, distance[between]
    return best, other, near, far


def assign(points: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, c: Centroids) -> tuple[np.ndarray, ...]:
    """The state of each point after the centroids moved: nearest and second nearest centroid,
    the most that the former and the least that any other can be away.

    Of equally near centroids the one with the smaller number wins.
    """
    first, second = first.copy(), second.copy()
    ranked = np.argsort(-c.moves, kind="stable")
    others = np.where(first == ranked[0], c.moves[ranked[min(1, len(ranked) - 1)]], c.moves[ranked[0]])
    upper, lower = (upper + c.moves[first]) * UP, lower * DOWN - others * UP
    alone = c.gaps[:, 0][first] / 2 * DOWN if c.gaps.size else np.full(len(first), np.inf)
    open_ = np.flatnonzero(~(upper < np.maximum(lower, alone)))
    upper[open_] = np.sqrt(_squares(points[open_], c.points[first[open_]])) * UP
    open_ = open_[~(upper[open_] < np.maximum(lower, alone)[open_])]
    if len(open_):
        first[open_], second[open_], near, far = _search(points[open_], first[open_], second[open_], c)
        upper[open_], lower[open_] = np.sqrt(near) * UP, np.sqrt(far) * DOWN
    return first, second, upper, lower


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, scale: int = 64, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding", size: int | None = None) -> Clusters:
    """``k`` clusters of vectors, whose numbers ``x`` count as ``floor(scale * x)``.

    The first centroids are the vectors whose ids have the smallest SHA-256 of ``seed:id``. Each
    round assigns every vector to the nearest centroid and replaces each centroid that has any by
    the rounded-down mean of its vectors; a last assignment follows. With fewer vectors than
    ``k`` each is a centroid.

    Vectors that are null, hold null or non-finite numbers, or have another length than ``size``
    (by default the commonest) are left out. Every row counts, also one that repeats an id or has
    none. An empty table gives no rows and no centroids. Numbers must leave squared distances
    within 64 bits.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "clusters")
    id_type = vectors.schema[id_column].dataType.simpleString()
    size = common_size(vectors, vector_column) if size is None else size

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                places, values = scaled_rows(part.column(1), size, scale)
                n = len(places)
                columns = [part.column(0).take(pa.array(places)), _lists(values), *_state(np.zeros(n), np.zeros(n), np.full(n, np.inf), np.zeros(n))]
                yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

    shape = f"id {id_type}, vector array<long>, first int, second int, upper double, lower double"
    rows = stored(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).mapInArrow(whole, shape), "round-0")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.select("vector", order.alias("key")).orderBy(F.col("key").asc_nulls_last(), "vector").limit(k).collect()
    points = np.array([r["vector"] for r in chosen], dtype=np.int64).reshape(len(chosen), size)
    if not len(points):
        return Clusters(rows.select(F.col("id").alias(id_column), F.col("first").alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centroids = Centroids.of(points)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, state in _parts(batches, size):
            yield pa.RecordBatch.from_arrays([ids, _lists(values), *_state(*assign(values, *state, centroids))], names=_NAMES)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, state in _parts(batches, size):
            nearest = assign(values, *state, centroids)[0]
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(_squares(values, centroids.points[nearest]))], names=["id", "cluster", "distance"])

    for turn in range(1, rounds + 1):
        rows = stored(rows.mapInArrow(step, shape), f"round-{turn}")
        moved = _means(rows, centroids.points)
        centroids = Centroids.of(moved, centroids.points)
    final = stored(rows.mapInArrow(finish, f"id {id_type}, cluster int, distance long"), "final")
    return Clusters(final.withColumnRenamed("id", id_column), centroids.points.tolist())


def _means(rows: DataFrame, points: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; a centroid without any stays."""
    n_centroids, size = points.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_centroids, size), np.int64), np.zeros(n_centroids, np.int64)
        for batch in batches:
            first = batch.column(1).to_numpy()
            np.add.at(sums, first, batch.column(0).flatten().to_numpy().reshape(-1, size))
            counts += np.bincount(first, minlength=n_centroids)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), _lists(sums[used])], names=["cluster", "n", "total"])

    # Sums of one task fit 64 bits; those of all tasks are added as decimals.
    parts = rows.select("vector", "first").mapInArrow(add, "cluster int, n long, total array<long>")
    sums = parts.select("cluster", "n", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(20,0)")).alias("total"))
    means = points.copy()
    for r in sums.collect():  # one row for each number of each centroid
        means[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return means


_NAMES = ["id", "vector", "first", "second", "upper", "lower"]


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _state(first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> list[pa.Array]:
    return [pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)), pa.array(upper), pa.array(lower)]


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """Ids, vectors and their state, a bounded number at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, size), [c.to_numpy() for c in part.columns[2:]]
