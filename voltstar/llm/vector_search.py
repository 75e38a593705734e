"""Nearest neighbours by inner product, from balanced posting lists.

Vectors are dealt to lists around centroids. Those near a boundary are put into several lists,
so that a search misses few by reading only the lists closest to its query. The centroids are
linked to their neighbours, and a query walks that graph to the lists whose distance is within
a ratio of the closest one's. Found vectors are scored on the original numbers.

The centroids and the ratio are fitted on a bounded sample; every vector is indexed. Adding one
coordinate that brings all vectors to the same length turns the largest inner product into the
smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.llm.vectors import ROWS, common_size, one_per_id, usable_rows
from voltstar.session import fresh_dir

SAMPLE_ROWS = 20_000
MAX_LISTS = 4096
REPLICAS = 4
"""Lists that a vector near a boundary may be in."""
BOUNDARIES = (1.005, 1.01, 1.02, 1.05, 1.1)
"""A further list takes a vector if its centroid is at most this many times as far as the closest.
The one that leaves the fewest vectors to score is chosen: wide ones suit vectors in clear groups."""
NEIGHBOURS = 16
EVERY_LIST = 1e6
"""A ratio that leaves no list out."""
BLOCK_ROWS = 4096
RECALL = 0.97
"""Share of the true neighbours that the sample's search must reach when the ratio is chosen."""


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


@dataclass(frozen=True)
class ListIndex:
    centroids: np.ndarray
    """With the added coordinate as the last one."""
    links: np.ndarray
    """For each centroid the numbers of others to walk on to."""
    length: float
    """The longest vector's length."""
    ratio: float = 1.0
    boundary: float = 1.0

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def homes(self, vectors: np.ndarray, boundary: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The lists that each vector goes into, as pairs of its number and a list's."""
        distance = _distances(self.lift(vectors), self.centroids)
        near = np.argsort(distance, axis=1, kind="stable")[:, :REPLICAS]
        apart = np.take_along_axis(distance, near, axis=1)
        row, place = np.nonzero(apart <= apart[:, :1] * (boundary or self.boundary))
        return row, near[row, place]

    def search(self, queries: np.ndarray, ratio: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The lists to read for each query, as pairs of its number and a list's.

        All queries walk at once. Each goes on from every centroid it has reached within the
        ratio of the closest so far, until no such centroid has unseen neighbours.
        """
        ratio = ratio or self.ratio
        lifted = np.hstack([queries, np.zeros((len(queries), 1))])
        distance = np.full((len(queries), len(self.centroids)), np.inf)
        spent = np.zeros(distance.shape, bool)
        entries = np.unique(np.linspace(0, len(self.centroids) - 1, 8).astype(int))
        distance[:, entries] = _distances(lifted, self.centroids[entries])
        while True:
            best = distance.min(axis=1, keepdims=True)
            query, at = np.nonzero((distance <= best * ratio) & ~spent)
            if not len(query):
                return np.nonzero(distance <= best * ratio)
            spent[query, at] = True
            fresh = np.unique((query[:, None] * len(self.centroids) + self.links[at]).ravel())
            query, to = np.divmod(fresh, len(self.centroids))
            unseen = np.isinf(distance[query, to])
            query, to = query[unseen], to[unseen]
            for part in range(0, len(query), 1 << 16):
                q, c = query[part : part + (1 << 16)], to[part : part + (1 << 16)]
                distance[q, c] = np.sqrt(((lifted[q] - self.centroids[c]) ** 2).sum(axis=1))

    def search_for(self, queries: np.ndarray, sizes: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``search``, but the lists of each query hold ``wanted`` vectors if all lists together do.

        A query in a small dense list may find no other within the ratio; it then takes the
        closest lists until they hold enough.
        """
        query, home = self.search(queries)
        few = np.flatnonzero(np.bincount(query, sizes[home], minlength=len(queries)) < wanted)
        lifted = np.hstack([queries[few], np.zeros((len(few), 1))])
        near = np.argsort(_distances(lifted, self.centroids), axis=1, kind="stable")
        held = sizes[near]
        row, place = np.nonzero(np.cumsum(held, axis=1) - held < wanted)
        pairs = np.concatenate([query * len(sizes) + home, few[row] * len(sizes) + near[row, place]])
        return np.divmod(np.unique(pairs), len(sizes))


def _split_evenly(points: np.ndarray, n_lists: int) -> np.ndarray:
    """The means of ``n_lists`` groups (a power of two) of equal size, halved along their widest axis."""
    groups = [points]
    while len(groups) < n_lists:
        halves = []
        for group in groups:
            centred = group - group.mean(axis=0)
            axis = centred[np.argmax((centred**2).sum(axis=1))]
            for _ in range(8):
                axis = centred.T @ (centred @ axis)
                axis /= np.linalg.norm(axis) + 1e-300
            order = np.argsort(centred @ axis, kind="stable")
            halves += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
        groups = halves
    return np.array([g.mean(axis=0) for g in groups])


def fit_lists(sample: np.ndarray, length: float, n_lists: int, k: int) -> ListIndex:
    """Centroids, their graph, and the boundary and ratio whose search finds enough of the sample's
    true ``k`` nearest neighbours while it scores the fewest vectors."""
    lifted = ListIndex(sample[:0], sample[:0], length).lift(sample)
    centroids = _split_evenly(lifted, n_lists)
    for _ in range(4):
        closest = _distances(lifted, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, closest, lifted)
        counts = np.bincount(closest, minlength=n_lists)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    near = np.argsort(_distances(centroids, centroids), axis=1, kind="stable")[:, :NEIGHBOURS]
    ring = (np.arange(n_lists)[:, None] + 1) % n_lists  # keeps the graph in one piece
    index = ListIndex(centroids, np.hstack([near, ring]), length)
    queries = np.arange(0, len(sample), max(1, len(sample) // 300))
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -np.inf
    wanted = np.argsort(-scores, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    members = {}
    for boundary in BOUNDARIES:
        members[boundary] = np.zeros((len(sample), n_lists), bool)
        members[boundary][index.homes(sample, boundary)] = True
    fits = []  # vectors scored, ratio and boundary
    for ratio in np.append(np.arange(1.02, 1.6, 0.01), EVERY_LIST):
        read = np.zeros((len(queries), n_lists), bool)
        read[index.search(sample[queries], ratio)] = True
        for boundary, member in list(members.items()):
            found = (member[wanted] & read[:, None, :]).any(axis=2)
            if not found.size or found.mean() >= RECALL or ratio == EVERY_LIST:
                fits.append((int((read @ member.sum(axis=0)).sum()), float(ratio), boundary))
                del members[boundary]
        if not members:
            break
    _, ratio, boundary = min(fits)
    return ListIndex(centroids, index.links, length, ratio, boundary)


def _best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query its ``k`` best ids and their scores; ties go to the smaller id."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    n = min(k, len(ids))
    floor = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n] if n else np.zeros(len(queries))
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    for i, query in enumerate(queries):
        at = np.flatnonzero((scores[i] >= floor[i] - slack[i]) & (scores[i] > -np.inf))
        exact = (vectors[at] * query).sum(axis=1)  # the same sum wherever the vector stands
        order = np.lexsort((ids[at], -exact))[:k]
        yield ids[at][order], exact[order]


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product to each query, its own id left out.

    Returns ``query_id``, ``rank`` from 1, the found id under ``id_column``, and ``score``, the
    inner product in double precision; ties go to the smaller id. Both inputs have the same two
    columns. Vectors that are null, zero, hold null or non-finite numbers or have another length
    than most take no part. Rows that repeat an id count once, with the smallest vector; rows
    without an id are left out. With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "vector-search")
    size = common_size(vectors, vector_column)

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                places, values = usable_rows(part.column(1), size)
                yield _vector_batch([part.column(0).take(pa.array(places)), pa.array(np.linalg.norm(values, axis=1))], ["id", "length"], values)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    clean = "id long, length double, vector array<double>"
    rows = stored(one_per_id(vectors, id_column, vector_column).mapInArrow(usable, clean), "vectors")
    asked = stored(one_per_id(queries, id_column, vector_column).mapInArrow(usable, clean), "queries")
    n_rows, length = rows.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0.0))).head()
    n_lists = min(MAX_LISTS, 1 << max(0, round(math.log2(max(n_rows, 1) ** 0.5 / 2))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / max(n_rows, 1)))
    index = _fit_in_a_task(chosen, length, n_lists, size, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _parts(batches, size):
            row, home = index.homes(values)
            yield _vector_batch([pa.array(home, pa.int32()), pa.array(ids[row])], ["list", "id"], values[row])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _parts(batches, size):
            row, home = index.search_for(values, sizes, (k + 1) * REPLICAS)  # a vector may be in several of them
            yield _vector_batch([pa.array(home, pa.int32()), pa.array(ids[row])], ["list", "id"], values[row])

    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        (query_ids, query), (ids, values) = ((t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)) for t in (left, right))
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], _FOUND)})
        found = [(q, [{"below": -s, "id": i} for i, s in zip(at.tolist(), exact.tolist())]) for first in range(0, len(query_ids), 256) for q, (at, exact) in zip(query_ids[first : first + 256].tolist(), _best(query[first : first + 256], values, query_ids[first : first + 256], ids, k))]
        return pa.table({"query_id": pa.array([q for q, _ in found], pa.int64()), "found": pa.array([f for _, f in found], _FOUND)})

    shape = "list int, id long, vector array<double>"
    listed = stored(rows.select("id", "vector").mapInArrow(place, shape), "lists")
    sizes = np.zeros(len(index.centroids), np.int64)
    for r in listed.groupBy("list").count().collect():  # MAX_LISTS rows at most
        sizes[r["list"]] = r["count"]
    routed = stored(asked.select("id", "vector").mapInArrow(route, shape), "routes")
    # Lists and their queries are cut into blocks, and every pair of blocks is a group of its own.
    blocks = [t.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(n)) for t, n in ((listed, "n_parts"), (routed, "n_turns"))]
    blocks = blocks[0].join(blocks[1], "list")
    parts = listed.join(blocks, "list").select("*", F.pmod(F.hash("id"), "n_parts").alias("part"), F.explode(F.sequence(F.lit(0), F.col("n_turns") - 1)).alias("turn"))
    turns = routed.join(blocks, "list").select("*", F.pmod(F.hash("id"), "n_turns").alias("turn"), F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"))
    left, right = (t.select("list", "part", "turn", "id", "vector").groupBy("list", "part", "turn") for t in (turns, parts))
    found = left.cogroup(right).applyInArrow(score, "query_id long, found array<struct<below: double, id: long>>")
    # A vector found in several lists comes with the same score each time, so its copies are
    # neighbours once sorted, and the first k * REPLICAS hits hold k different ones.
    hits = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k * REPLICAS)
    best = found.groupBy("query_id").agg(F.slice(F.array_distinct(hits), 1, k).alias("found"))
    ranked = best.select("query_id", F.posexplode("found").alias("place", "hit"))
    id_type = vectors.schema[id_column].dataType.simpleString()
    return ranked.select(F.col("query_id").cast(id_type).alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("hit.id").cast(id_type).alias(id_column), (-F.col("hit.below")).alias("score"))


_FOUND = pa.list_(pa.struct([("below", pa.float64()), ("id", pa.int64())]))


def _vector_batch(columns: list[pa.Array], names: list[str], vectors: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()))], names=[*names, "vector"])


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, a bounded number at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            ids, values = batch.slice(at, ROWS).columns
            yield ids.to_numpy(), values.flatten().to_numpy().reshape(-1, size)


def _fit_in_a_task(chosen: DataFrame, length: float, n_lists: int, size: int, k: int) -> ListIndex:
    """The index of the bounded sample; only centroids and links come back."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [values for _, values in _parts(batches, size)]
        if parts:
            index = fit_lists(np.concatenate(parts), length, n_lists if sum(map(len, parts)) >= 2 * n_lists else 1, k)
            yield pa.RecordBatch.from_arrays([pa.array([index.centroids.tobytes()]), pa.array([index.links.astype("<i8").tobytes()]), pa.array([index.ratio]), pa.array([index.boundary])], names=["centroids", "links", "ratio", "boundary"])

    fitted = chosen.select("id", "vector").repartition(1).sortWithinPartitions("id").mapInArrow(fit, "centroids binary, links binary, ratio double, boundary double").head()
    if fitted is None:
        return ListIndex(np.zeros((1, size + 1)), np.zeros((1, 1), np.int64), length, EVERY_LIST)
    centroids = np.frombuffer(fitted["centroids"]).reshape(-1, size + 1)
    return ListIndex(centroids, np.frombuffer(fitted["links"], "<i8").reshape(len(centroids), -1), length, fitted["ratio"], fitted["boundary"])
