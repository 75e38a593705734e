"""Packing of tokenized documents into training windows of several lengths.

Windows come in tiers: the context length and the powers of two below it, down to
``SHORTEST_TIER``. A document is cut into full context windows, and its rest is routed to the
shortest tier that holds it, so short documents don't share attention with many others. Tiers
are packed from the longest down. Each of their windows is opened by one of their own rests; the
gap is filled with the longest rests that fit, which mostly come from shorter tiers, and closed
with the start of another one. What a group has left over at the end is cut to fill shorter windows
exactly, so only the last few ids of a group are ever padded. The windows of all tiers are then
dealt to step groups of equal size so that attention costs are even.

Documents are packed in groups of a few megabytes, where they are read: nothing is shuffled
and a group's size does not depend on the table's.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from voltstar.llm.chunks import blocks, text_column
from voltstar.llm.vocabularies import chunk_encoder

SHORTEST_TIER = 256
SHORTEST_WINDOW = 64
"""Length down to which the ids left over at the end get windows that fit them."""


class _Rests:
    """Unplaced document ends by length, the longest that fits first."""

    def __init__(self, documents: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._by_length: dict[int, list[tuple[int, int]]] = {}
        for d, s, n in zip(documents.tolist(), starts.tolist(), lengths.tolist()):
            self._by_length.setdefault(n, []).append((d, s))
        self._lengths = sorted(self._by_length)

    def take(self, room: int) -> tuple[int, int, int] | None:
        """The longest rest of at most ``room`` ids: document, start and length."""
        at = bisect_right(self._lengths, room) - 1
        if at < 0:
            return None
        n = self._lengths[at]
        document, start = self._by_length[n].pop()
        if not self._by_length[n]:
            del self._by_length[n], self._lengths[at]
        return document, start, n

    def take_part(self, room: int) -> tuple[int, int, int] | None:
        """The first ``room`` ids of the shortest rest, all of which are longer than that."""
        if not self._lengths:
            return None
        document, start, n = self.take(self._lengths[0])
        self.put(document, start + room, n - room)
        return document, start, room

    def put(self, document: int, start: int, n: int) -> None:
        if n not in self._by_length:
            insort(self._lengths, n)
        self._by_length.setdefault(n, []).append((document, start))


def pack(lengths: np.ndarray, context: int = 2048) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows that hold every id of documents of these lengths once.

    ``context`` is a power of two. Each window is its length and its pieces (document, start,
    number of ids); pieces leave no gap between them.
    """
    windows = [(context, [(d, at, context)]) for d in np.flatnonzero(lengths >= context).tolist() for at in range(0, int(lengths[d]) - context + 1, context)]
    ends = np.flatnonzero(lengths % context)
    rests = _Rests(ends, lengths[ends] // context * context, lengths[ends] % context)
    last: list[tuple[int, int, int]] = []
    while longest := rests.take(context):
        tier = min(context, max(SHORTEST_TIER, 1 << (longest[2] - 1).bit_length()))
        pieces, room = [longest], tier - longest[2]
        while room and (piece := rests.take(room) or rests.take_part(room)):
            pieces.append(piece)
            room -= piece[2]
        if room:
            last = pieces
        else:
            windows.append((tier, pieces))
    left = sum(n for _, _, n in last)
    while left:
        size = 1 << (left.bit_length() - 1)
        window, size = (size, size) if size >= SHORTEST_WINDOW else (context, left)
        pieces, room = [], size
        while room:
            document, start, n = last.pop(0)
            pieces.append((document, start, min(n, room)))
            if n > room:
                last.insert(0, (document, start + room, n - room))
            room -= pieces[-1][2]
        windows.append((window, pieces))
        left -= size
    return windows


def step_groups(windows: list[tuple[int, list[tuple[int, int, int]]]], size: int) -> np.ndarray:
    """A step group for each window: groups of about ``size`` windows with even attention cost.

    Windows are dealt in order of cost (the sum of squared piece lengths), back and forth.
    """
    n_groups = -(-len(windows) // size)
    order = np.argsort([-sum(n * n for _, _, n in pieces) for _, pieces in windows], kind="stable")
    turn, place = np.divmod(np.arange(len(windows)), max(n_groups, 1))
    out = np.empty(len(windows), np.int64)
    out[order] = np.where(turn % 2, n_groups - 1 - place, place)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, context: int = 2048, step_size: int = 64, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Encode whole texts, add ``end_id`` to each, and pack all ids into windows.

    Returns a row per piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` (unsigned, over the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that window, ``window`` (its length) and
    ``step_group``. Null texts count as empty and consist of the end id; repeated rows and rows
    without an id are packed each; other columns are left out. Sequence and group ids are
    unique but have gaps, since tasks number theirs independently.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        next_window = next_group = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, texts in blocks(text_column(batch.column(1))):
                ids, starts = encoder.ids(texts)
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                sizes = np.diff(starts) + 1
                first = np.cumsum(sizes) - sizes
                windows = pack(sizes, context)
                groups = step_groups(windows, step_size)
                document, start, length = np.array([p for _, pieces in windows for p in pieces], np.int64).T
                counts = np.array([len(pieces) for _, pieces in windows])
                window = np.repeat(np.arange(len(windows)), counts)
                filled = np.cumsum(length) - length
                offset = filled - filled[np.cumsum(counts) - counts][window]
                begin = first[document] + start
                sums = [zlib.crc32(ids[b : b + n]) for b, n in zip(begin.tolist(), length.tolist())]
                columns = [start, length, np.array(sums, np.int64), sizes[document], next_window + window, offset, np.array([w for w, _ in windows])[window], next_group + groups[window]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)).take(pa.array(document)), *(pa.array(c, pa.int64()) for c in columns)], names=names)
                next_window += len(windows)
                next_group += int(groups.max()) + 1

    return docs.select(id_column, text_column_name).mapInArrow(run, f"`{id_column}` {id_type}, " + ", ".join(f"`{n}` long" for n in names[1:]))
