"""Exact batch tokenization that encodes each distinct stretch of text once.

Texts repeat their words, and the tokenizers never merge across certain points: before
white space that follows a visible character, and (where the tokenizer splits letters from
punctuation) before a stop or comma that follows a letter. Cutting there leaves the ids as
they are, so a text's ids are those of its chunks in a row. ``ChunkEncoder`` cuts a batch,
encodes the chunks it has not met and looks the rest up. The look-up table is emptied when
it reaches ``max_entries``, which bounds a worker's memory.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
"""Text handled at a time; one longer text forms a block of its own."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BLANK = np.zeros(256, bool)
_BLANK[0x20] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,!?;:"]] = True
# Last byte but one of every white-space character beyond ASCII, and of U+2581.
_MAYBE_WIDE_SPACE = np.zeros(256, bool)
_MAYBE_WIDE_SPACE[[0xC2, 0x80, 0x81, 0x9A, 0x96]] = True


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A string column as one array with 32-bit offsets, null as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text starts (with the end as last item)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``limit`` bytes, each with the position of its first text."""
    _, starts = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


class ChunkEncoder:
    """Ids of whole texts, equal to those of the tokenizer's own call on each text.

    ``encode`` takes a list of strings and returns how many tokens each has and, all strings'
    tokens in a row, one or more arrays about them, the ids first. With ``pieces`` the chunks
    suit a SentencePiece model: they start only at blanks, and a chunk's first blank is left
    to the model, which puts one before every text. ``stops`` also cuts between an ASCII
    letter and a following stop or comma. ``whole`` cuts nowhere.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, ...]], *, stops: bool = False, pieces: bool = False, whole: bool = False, max_entries: int = 400_000):
        self._encode, self._stops, self._pieces, self._whole, self._max = encode, stops, pieces, whole, max_entries
        self._reset()

    def _reset(self) -> None:
        self._index: dict[str, int] = {}
        self._columns: list[np.ndarray] = []
        self._starts = np.zeros(1, np.int64)

    def _edges(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where chunks start in the bytes of all texts, with the end as last item."""
        cuts = np.zeros(len(raw) + 1, bool)
        if len(raw) > 1 and not self._whole:
            gap = (_BLANK if self._pieces else _SPACE)[raw[1:]] & _VISIBLE[raw[:-1]]
            gap[1:] &= ~((raw[1:-1] >= 0x80) & _MAYBE_WIDE_SPACE[raw[:-2]])
            if self._stops:
                gap |= _STOP[raw[1:]] & _LETTER[raw[:-1]]
            cuts[1:-1] = gap
            if self._pieces:  # a blank that ends a text stays with the word before it
                cuts[starts[1:] - 1] = False
        cuts[starts] = True
        cuts[-1] = True
        return np.flatnonzero(cuts).astype(np.int32)

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """The table's entry for each chunk, new ones encoded first."""
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._index) > self._max:
            self._reset()
        index = self._index
        new = [c for c in distinct if c not in index]
        if new or not self._columns:
            collects = gc.isenabled()
            gc.disable()  # many short lists at once, none in a cycle
            sizes, *columns = self._encode([c.removeprefix(" ") for c in new] if self._pieces else new)
            index.update(zip(new, range(len(index), len(index) + len(new))))
            if collects:
                gc.enable()
            self._columns = [np.concatenate(pair) for pair in zip(self._columns, columns)] or columns
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        entries = np.fromiter(map(index.__getitem__, distinct), np.int64, len(distinct))
        return entries[coded.indices.to_numpy(zero_copy_only=False)]

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each chunk's entry and first byte in its text, and the first chunk of each text (and the end)."""
        led = pc.starts_with(texts, " ").to_numpy(zero_copy_only=False) if self._pieces else np.zeros(0, bool)
        if led.any():  # the model's own blank would otherwise replace the text's first one
            texts = pc.if_else(pa.array(led), pc.binary_join_element_wise(" ", texts, ""), texts)
        raw, starts = text_bytes(texts)
        edges = self._edges(raw, starts)
        chunks = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(raw)))
        firsts = np.searchsorted(edges, starts)
        begins = edges[:-1] - np.repeat(starts[:-1] + (led if led.any() else 0), np.diff(firsts))
        return self._look_up(chunks), begins, firsts

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        out = np.zeros(len(texts), np.int64)
        for at, block in blocks(texts):
            entries, _, firsts = self._entries(block)
            sizes = np.concatenate([[0], np.cumsum(self._starts[entries + 1] - self._starts[entries])])
            out[at : at + len(block)] = np.diff(sizes[firsts])
        return out

    def columns(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Where each text's tokens start (and the end), each token's chunk's first byte in its
        text, and the token arrays that ``encode`` gives, ids first."""
        entries, begins, firsts = self._entries(texts)
        froms = self._starts[entries]
        sizes = self._starts[entries + 1] - froms
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(froms - ends[:-1], sizes) + np.arange(ends[-1])
        return ends[firsts], np.repeat(begins, sizes), [c[at] for c in self._columns]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (with the end as last item)."""
        starts, _, columns = self.columns(texts)
        return columns[0], starts


def id_lists(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of the lists and all their items in a row."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return sizes, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
