"""Texts beyond one slice give the results of shorter ones, in bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import ODD_TEXTS, clashing, prose, rows_of
from tests.llm.test_texts import without_passages
from voltstar.llm import language_id, near_dedup, passage_dedup, words

TEXTS = pa.array([*(t or "" for t in ODD_TEXTS), prose(1, 3000), " led", "w" * 50 + " " * 50, ""])


def results():
    shingles = near_dedup.shingle_sets(TEXTS, 5)
    ngrams = [a for pair in language_id._ngram_counts(TEXTS) for a in pair]
    return [*words.word_hashes(TEXTS), *words.word_hashes(TEXTS, lower=True), near_dedup.super_minhash(*shingles), *ngrams]


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_slices_change_nothing(monkeypatch, size):
    whole = results()
    monkeypatch.setattr(words, "BLOCK_BYTES", size)
    monkeypatch.setattr(near_dedup, "SLICE_SHINGLES", size)
    monkeypatch.setattr(language_id, "SLICE_LETTERS", size)
    assert all(map(np.array_equal, whole, results()))


@pytest.mark.parametrize("text", [prose(2, 100_000) * 5, "x" * 5_000_000, " " * 5_000_000])
def test_memory_for_one_long_text(text):
    """At most 12 bytes per byte of text, and 120 MB for a slice."""
    texts = pa.array([text])
    at = pa.array([[0] if len(text.split()) >= 50 else None], pa.list_(pa.int32()))
    for run in (
        lambda: words.word_hashes(texts),
        lambda: list(language_id._ngram_counts(texts)),
        lambda: passage_dedup._without(texts, at, pa.array([False]), 50, False),
    ):
        tracemalloc.start()
        run()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 12 * len(text) + 120e6


def test_passages_of_a_long_text(spark):
    shared = prose(3, 70)
    texts = [shared, f"{prose(4, 400_000, words=400_000)} {shared} end", f"\n{shared}"]
    assert rows_of(passage_dedup.remove_repeated_passages(clashing(spark, texts))) == sorted(without_passages(texts, 50), key=repr)


def test_layout_around_removed_passages():
    """Made-up windows of two words, removed at several places, side by side and at both ends."""
    texts = pa.array([" a b\tc  d e ", "a b", "\n a b ", "", "c\n d"])
    at = pa.array([[0, 3], None, None, None, [0]], pa.list_(pa.int32()))
    copied = pa.array([False, None, True, True, False])
    found = [passage_dedup._without(texts, at, copied, 2, layout) for layout in (False, True)]
    assert [f[0].tolist() for f in found] == [[5, 2, 2, 0, 2]] * 2 and [f[1].tolist() for f in found] == [[4, 0, 2, 0, 2]] * 2
    assert [f[2].to_pylist() for f in found] == [["c", "a b", "", "", ""], [" c  ", "a b", "", "", ""]]
