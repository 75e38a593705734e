"""Connected components of a graph that no single machine holds.

Every task first merges the links it has with a local union-find, which leaves at most one link
per node. The rest follows the alternating star method: in turn, each node links its larger
neighbours, then its smaller ones, to the smallest it knows, until every component is a star
around its smallest node. The number of turns grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.session import fresh_dir


def merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these links, and for each the smallest node reachable from it."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        open_ = root[x] != root[y]
        x, y = x[open_], y[open_]
        if not len(x):
            return nodes, nodes[root]
        rx, ry = root[x], root[y]
        np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
        while not np.array_equal(up := root[root], root):
            root = up


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, low = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a, b = (c.to_numpy() for c in batch.columns)
        node, low = merge_links(np.concatenate([node, a]), np.concatenate([low, b]))
    linked = node != low
    yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(low[linked])], names=["node", "low"])


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Stored rows; joined with others, they let Spark split a node with many links."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of the links in the first two columns (whole numbers, not null).

    Returns ``id`` and ``component_id``, the smallest node reachable, the node itself included.
    Direction, repeated links and links of a node to itself make no difference, except that a
    node with no other link is left out. No links give no rows.
    """
    folder = fresh_dir(links.sparkSession, "components")
    a, b = links.columns[:2]
    stars = links.select(F.col(a).cast("long"), F.col(b).cast("long")).mapInArrow(_merge_locally, "node long, low long")
    turn, before = 0, None
    while True:
        stars = _stored(stars, f"{folder}/{turn}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % (1 << 40))).head()
        if state == before or not state[0]:
            return stars.select(F.col("node").alias("id"), F.col("low").alias("component_id")).union(stars.select("low", "low").distinct())
        turn, before = turn + 1, state
        # Larger neighbours of each node move to the smallest node that it knows ...
        both = stars.union(stars.select("low", "node")).toDF("node", "other")
        least = _stored(both.groupBy("node").agg(F.min("other").alias("least")), f"{folder}/{turn}-least")
        moved = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("low")).distinct()
        # ... and then its smaller ones, with the node itself.
        least = _stored(moved.groupBy("node").agg(F.min("low").alias("least")), f"{folder}/{turn}-least-of-smaller")
        smaller = moved.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = smaller.union(least).distinct()
