"""Groups of near-identical documents, by word shingles and SuperMinHash.

1. Every document's distinct shingles give a SuperMinHash signature. Texts with equal shingle
   sets are taken together from here on, so a text copied a million times costs one.
2. Bands of the signature are posting keys. Documents that share a band are candidates.
3. In each posting list every member is checked against the first one, on the full shingle
   sets, and the links found are merged into components. Then only pairs that share a band but
   not yet a component are left, and all of those are checked too. Large groups of near copies
   so cost a check or a few per member instead of one per pair.

A pair at the threshold shares no band with a probability of about 1 in 20,000 (at 0.8; less
above it), and only then can a link be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.llm.chunks import blocks, text_column
from voltstar.llm.components import connected_components, merge_links
from voltstar.llm.words import BLOCK_BYTES, mix, run_hashes, word_hashes
from voltstar.session import stored

SLOTS = 127
"""Signature length. A prime, so that ``start + rank * step`` visits every slot once and any two
slots in every order equally often, as full random permutations do."""
BAND = 5
N_BANDS = SLOTS // BAND
SLICE_SHINGLES = 1 << 20
"""Shingles that enter signatures at a time; only a very long text has more."""
BLOCK_ROWS = 256
"""Documents of a posting list that one task compares at a time."""


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, all in a row, and where each text's start.

    A shingle is a run of ``size`` words without regard to the case of A-Z; a text with fewer
    words is one shingle as a whole, and one without words has none.
    """
    sets = []
    for _, part in blocks(texts, BLOCK_BYTES):
        words, starts = word_hashes(part, lower=True)
        runs = run_hashes(words, size)
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            n = end - begin
            sets.append(np.unique(runs[begin : end - size + 1]) if n >= size else run_hashes(words[begin:end], n, seed=n) if n else words[:0])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def super_minhash(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One signature row per set: for each slot the smallest value of any of its shingles.

    Each shingle visits the slots in an order of its own and leaves its rank plus a random
    fraction there. A value is a rank in the upper seven bits, so once all slots of a set hold
    values below the next rank the set is done, which takes few ranks for all but small sets.
    """
    n_sets = len(starts) - 1
    signature = np.full(n_sets * SLOTS, np.uint64((1 << 64) - 1))
    for low in range(0, len(shingles), SLICE_SHINGLES):
        part = shingles[low : low + SLICE_SHINGLES]
        owner = np.repeat(np.arange(n_sets), np.diff(np.clip(starts, low, low + len(part))))
        order = mix(part ^ np.uint64(0x5851F42D4C957F2D))
        start, step = (order & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS), (order >> np.uint64(32)) % np.uint64(SLOTS - 1) + np.uint64(1)
        for rank in range(SLOTS):
            if not len(part):
                break
            value = (mix(part + np.uint64(rank * 0x2545F4914F6CDD1D % (1 << 64))) >> np.uint64(7)) | np.uint64(rank << 57)
            np.minimum.at(signature, owner * SLOTS + start.astype(np.int64), value)
            start = (start + step) % np.uint64(SLOTS)
            unfinished = (signature.reshape(n_sets, SLOTS).max(axis=1) >= np.uint64(rank + 1 << 57))[owner]
            if not unfinished.all():
                part, owner, start, step = (x[unfinished] for x in (part, owner, start, step))
    return signature.reshape(n_sets, SLOTS)


def _signatures(keyed: DataFrame, size: int) -> DataFrame:
    """Per row: ``n_shingles``, two numbers that identify the set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(text_column(batch.column(1)), BLOCK_BYTES):
                shingles, starts = shingle_sets(texts, size)
                signature = super_minhash(shingles, starts)
                bands = run_hashes(signature[:, : N_BANDS * BAND].ravel(), BAND)[::BAND] if len(texts) else signature.ravel()
                bands = mix(bands.reshape(-1, N_BANDS) + np.arange(N_BANDS, dtype=np.uint64))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(seed)), dtype=np.uint64)]) for seed in (1, 2)]
                marks = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(np.diff(starts)),
                        *map(pa.array, marks),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, N_BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))),
                    ],
                    names=["id", "n_shingles", "mark", "mark2", "bands"],
                )

    return keyed.select("id", "text").mapInArrow(sign, "id long, n_shingles long, mark long, mark2 long, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose full shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, near = batch.column(0), batch.column(1), np.zeros(len(batch), bool)
            one, two = text_column(batch.column(2)), text_column(batch.column(3))
            for at, part in blocks(one, BLOCK_BYTES):
                for further, other in blocks(two.slice(at, len(part)), BLOCK_BYTES):
                    x, xs = shingle_sets(part.slice(further, len(other)), size)
                    y, ys = shingle_sets(other, size)
                    for i in range(len(other)):
                        left, right = x[xs[i] : xs[i + 1]], y[ys[i] : ys[i + 1]]
                        both = len(left) + len(right) - len(np.union1d(left, right))
                        near[at + further + i] = both > 0 and 100 * both >= percent * (len(left) + len(right) - both)
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(near))

    one, two = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _link_apart(placed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components that share a posting list, as pairs of component ids.

    What lies outside a list's largest component is checked against every member that it isn't
    connected with, unless their numbers of shingles rule a link out. Both sides are cut into
    blocks that meet in a task each. A task merges its links and returns one per component at
    most, never the pairs it looked at.
    """
    sizes = placed.groupBy("band", "component_id").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("band").agg(F.max_by("component_id", "n").alias("largest"), F.max("n").alias("most"), F.sum("n").alias("n"))
    # Each member was checked against the head, so a list of two is done.
    lists = lists.where("most < n AND n > 2").select("band", "largest", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("n_blocks"), F.ceil((F.col("n") - F.col("most")) / BLOCK_ROWS).cast("int").alias("n_turns"))
    member = placed.join(stored(lists, "unfinished-lists"), "band").select("*", F.pmod(F.hash("id"), "n_blocks").alias("block"), F.pmod(F.xxhash64("id"), "n_turns").cast("int").alias("turn"))
    inside = member.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("n_turns") - 1))).withColumn("outside", F.lit(False))
    outside = member.where("component_id <> largest").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).withColumn("outside", F.lit(True))

    def check(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        shingles, starts = shingle_sets(text_column(group["text"]), size)
        component, outer = group["component_id"].to_numpy(), group["outside"].to_numpy()
        lengths = np.diff(starts)
        # In order of size, those whose size allows a link with a given set are neighbours.
        inner = np.flatnonzero(~outer & (lengths > 0))
        inner = inner[np.argsort(lengths[inner], kind="stable")]
        sizes, component_of = lengths[inner], component[inner]
        shared = np.concatenate([shingles[:0], *(shingles[starts[i] : starts[i + 1]] for i in inner)])
        edges, owner = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(len(inner)), sizes)
        links = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(outer & (lengths > 0)):
            own = shingles[starts[i] : starts[i + 1]]
            first, last = np.searchsorted(100 * sizes, percent * len(own)), np.searchsorted(percent * sizes, 100 * len(own), "right")
            if first >= last:
                continue
            near = shared[edges[first] : edges[last]]
            found = own[np.minimum(np.searchsorted(own, near), len(own) - 1)] == near
            both = np.bincount(owner[edges[first] : edges[last]][found] - first, minlength=last - first)
            linked = component_of[first:last][100 * both >= percent * (sizes[first:last] + len(own) - both)]
            links.append(np.stack([np.full(len(linked), component[i]), linked]))
        node, low = merge_links(*np.concatenate(links, axis=1))
        return pa.table({"a": node[node != low], "b": low[node != low]})

    columns = ["band", "block", "turn", "id", "component_id", "outside"]
    rows = inside.select(columns).union(outside.select(columns)).join(texts, "id")
    return rows.groupBy("band", "block", "turn").applyInArrow(check, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle``-word runs share at least ``percent``
    in a hundred of their union. ``component_id`` is the smallest id reachable by links, and the
    document with that id is the one to keep. Null texts and texts without words have no
    shingles, are linked with nothing and are kept. Rows that repeat an id count as one document,
    with the text that sorts last. Rows without an id are linked with nothing, have no component and are kept. Other
    columns are left out. Ids are whole numbers.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column_name).alias("text"))
    signed = stored(_signatures(keyed, shingle), "signatures")
    # One document stands for all that have its shingle set.
    sets = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("mark", "mark2").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    postings = sets.select(F.explode("bands").alias("band"), "id")
    lists = postings.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last").drop("last")
    # Stored, as are the other sides of joins below, so that Spark can split a long list's rows.
    members = stored(postings.join(stored(lists, "lists"), "band"), "members")
    suspects = members.select("id").distinct()
    texts = stored(keyed.join(suspects, "id").groupBy("id").agg(F.max("text").alias("text")), "texts")

    links = stored(_confirm(members.where("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct(), texts, shingle, percent), "links")
    groups = connected_components(links)
    placed = stored(members.join(groups, "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("component_id")), "placed")
    more = stored(_link_apart(placed, texts, shingle, percent), "more-links")
    if not more.isEmpty():
        merged = connected_components(more).toDF("component_id", "merged_id")
        alone = more.select(F.col("a").alias("id")).union(more.select("b")).distinct().join(groups, "id", "left_anti")
        groups = groups.union(alone.select("id", "id")).join(merged, "component_id", "left").select("id", F.coalesce("merged_id", "component_id").alias("component_id"))

    component = sets.select("mark", "mark2", F.col("id").alias("set_id")).join(groups.toDF("set_id", "component_id"), "set_id", "left").select("mark", "mark2", F.coalesce("component_id", "set_id").alias("component_id"))
    linked = signed.select("id", "n_shingles", *(F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col(m)).alias(m) for m in ("mark", "mark2")))
    out = linked.join(component, ["mark", "mark2"], "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").cast(id_type).alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
