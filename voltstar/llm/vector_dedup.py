"""Groups of near-identical embeddings, by random-hyperplane hashing.

The side of a random hyperplane on which a vector lies gives one bit; vectors at a small angle
agree in most bits. Several tables each cut the vectors into buckets by a few bits. Within a
bucket all pairs are compared by exact cosine, block by block, so that no bucket has to fit
one task. Blocks return counts and merged links, never pairs, and a pair that meets in several
tables counts in the first. Equal vectors are compared once for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.llm.components import connected_components, merge_links
from voltstar.llm.vectors import ROWS, common_size, one_per_id, usable_rows
from voltstar.session import stored

BUCKET_ROWS = 128
"""Rows aimed at per bucket; the number of bits follows from it and the table's size."""
BLOCK_ROWS = 1024
MISSED = 1e-4
"""The chance that a pair exactly at the threshold shares no bucket; closer pairs miss less."""


def _tables(n_rows: int, cosine: float) -> tuple[int, int]:
    """Bits per table and number of tables."""
    bits = min(30, max(4, math.ceil(math.log2(max(n_rows, 1) / BUCKET_ROWS)) if n_rows > BUCKET_ROWS else 0))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _links_of_block(table: int, left: tuple, right: tuple | None, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector with links in these blocks: its id, its new links, the smallest id linked."""
    (ids, units, codes, copies), (other_ids, other_units, other_codes, other_copies) = left, right or left
    x, y = np.nonzero(units @ other_units.T >= cosine)
    if right is None:
        x, y = x[x < y], y[x < y]
    nodes, low = merge_links(ids[x], other_ids[y])
    for earlier in range(table):
        new = codes[x, earlier] != other_codes[y, earlier]
        x, y = x[new], y[new]
    ends = np.searchsorted(nodes, np.concatenate([ids[x], other_ids[y]]))
    return nodes, np.bincount(ends, np.concatenate([other_copies[y], copies[x]]), len(nodes)), low


def group_near_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per id: ``n_links`` (other vectors found with at least this cosine),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether it is that one).

    Vectors that are null, zero, hold null or non-finite numbers or have another length than
    most are linked with nothing and are kept. Rows that repeat an id count once, with the
    smallest vector; rows without an id are left out, as are other columns.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    size = common_size(vectors, vector_column)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger
    usable = (F.size("vector") == size) & finite & F.exists("vector", lambda x: x != 0)
    marks = {name: F.when(usable, F.xxhash64(F.lit(seed), "vector")) for seed, name in enumerate(("mark", "mark2"))}
    rows = stored(one_per_id(vectors, id_column, vector_column).withColumns(marks), "near-vectors")
    # Tables that meet many rows of one key are stored first, so that Spark can split those rows in the join.
    repeated = stored(rows.where("mark IS NOT NULL").groupBy("mark", "mark2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), "equal-vectors")
    rows = rows.join(repeated, ["mark", "mark2"], "left").withColumns({"first_id": F.coalesce("first_id", "id"), "copies": F.coalesce("copies", F.lit(1))})
    distinct = stored(rows.where("mark IS NOT NULL AND id = first_id").select("id", "vector", "copies"), "distinct-vectors")
    bits, n_tables = _tables(distinct.count(), cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(11).standard_normal((size, n_tables * bits))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                places, values = usable_rows(part.column(1), size)
                values /= np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                codes = ((values @ planes > 0).reshape(-1, n_tables, bits) @ (1 << np.arange(bits))).astype(np.int32)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), m.shape[1]).cast(pa.list_(t)) for m, t in ((values, pa.float64()), (codes, pa.int32()))]
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(places)) for c in (0, 2)), *lists], names=["id", "copies", "unit", "codes"])

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        table, _, one, two = (k.as_py() for k in key)
        group = group.combine_chunks()
        ids, chunk, copies = (group[c].to_numpy() for c in ("id", "chunk", "copies"))
        units, codes = (group[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("unit", "codes"))
        blocks = [(ids[at], units[at], codes[at], copies[at]) for at in (chunk == one, chunk == two)]
        found = _links_of_block(table, blocks[0], None if one == two else blocks[1], cosine)
        return pa.table([pa.array(c.astype(np.int64)) for c in found], names=["id", "n", "low"])

    signed = distinct.mapInArrow(sign, "id long, copies long, unit array<double>, codes array<int>")
    hashed = signed.select("*", F.posexplode("codes").alias("table", "code"))
    # A bucket of many rows is cut into chunks; each pair of chunks meets in a group of its own.
    sizes = signed.select(F.posexplode("codes").alias("table", "code")).groupBy("table", "code").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_chunks"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = hashed.join(stored(sizes, "vector-buckets"), ["table", "code"]).withColumn("chunk", F.pmod(F.hash("id"), F.col("n_chunks")))
    meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
    groups = meetings.select("table", "code", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"), "chunk", "id", "copies", "unit", "codes")
    links = stored(groups.groupBy("table", "code", "one", "two").applyInArrow(compare, "id long, n long, low long"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(links.where("id <> low").select("id", "low"))
    found = stored(counts.join(components, "id", "left").withColumnRenamed("id", "first_id"), "linked-vectors")
    out = rows.select("id", "first_id", "copies").join(found, "first_id", "left")
    component = F.coalesce("component_id", "first_id")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return out.select(F.col("id").cast(id_type).alias(id_column), n_links.alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
