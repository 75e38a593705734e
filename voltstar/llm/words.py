"""Words of whole batches of text and 64-bit hashes of them, without a Python loop per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Those six are single bytes in UTF-8, so texts are cut without decoding them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from voltstar.llm.chunks import text_bytes

BLOCK_BYTES = 2 << 20
"""Text hashed at a time; the arrays of a block take about thirty times that. One longer text
forms a block of its own, of which only arrays with an item per word are held whole."""

_WORD = np.ones(256, bool)
_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BYTE_KEYS = np.where(_WORD, np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64), np.uint64(0))
_LOWER_KEYS = _BYTE_KEYS.copy()
_LOWER_KEYS[0x41:0x5B] = _BYTE_KEYS[0x61:0x7B]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers in which every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the texts' bytes belong to words, where each word begins, and where each text's
    words start in that list (with the end as last item)."""
    raw, starts = text_bytes(texts)
    inside = _WORD[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = starts[:-1][starts[:-1] < len(raw)]
    first[at] = inside[at]
    begins = np.flatnonzero(first)
    return inside, begins, np.searchsorted(begins, starts)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in a row, and where each text's words start (with the end as last
    item). ``lower`` ignores the case of A-Z.

    A hash is a sum over the word's letters, so a long text, or a long word, is summed up in
    slices of ``BLOCK_BYTES``.
    """
    raw, _ = text_bytes(texts)
    _, begins, words = word_places(texts)
    keys = _LOWER_KEYS if lower else _BYTE_KEYS
    sums = np.zeros(len(begins) + 1, np.uint64)  # the first is for white space before all words
    for low in range(0, len(raw), BLOCK_BYTES):
        part = raw[low : low + BLOCK_BYTES]
        first, end = np.searchsorted(begins, low, "right"), np.searchsorted(begins, low + len(part))
        edges = np.concatenate([[0], begins[first:end] - low])
        sizes = np.diff(edges, append=len(part))
        powers = np.cumprod(np.full(int(sizes.max()), _STEP))
        found = np.add.reduceat(keys[part] * powers[np.arange(len(part)) - np.repeat(edges, sizes)], edges)
        if first:  # letters of this word that earlier slices had
            found[:1] *= np.uint64(pow(int(_STEP), int(low - begins[first - 1]), 1 << 64))
        sums[first : end + 1] += found
    return mix(sums[1:]), words


def run_hashes(words: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The hash of every run of ``n`` consecutive items, built from runs of doubling length."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out, size, span, level = None, 0, 1, words ^ np.uint64(seed)
    while True:
        if n & span:
            out = level if out is None else mix(out[: len(level) - size] * _STEP + level[size:])
            size += span
        if size == n:
            return out
        level = mix(level[:-span] * _STEP + level[span:])
        span *= 2


def complete_runs(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of the runs of ``n`` consecutive items lie within one text."""
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1])
    return left[: max(0, int(starts[-1]) - n + 1)] >= n
