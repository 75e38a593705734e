"""SentencePiece encoding that keeps where in the original text each piece comes from.

The model's compiled character map rewrites the longest matching prefix again and again; the
library's normaliser records for every normalised character the source character it stems
from. Pieces are laid along the normalised characters and projected back to source bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltstar.llm.chunks import ChunkEncoder, blocks, id_lists, text_column
from voltstar.llm.vocabularies import joins_words, piece_model

ENCODED_BYTES = 1 << 20
DECODED_ROWS = 128
"""How much a worker takes at a time; Python lists of ids need about forty bytes an id."""


@functools.cache
def _advances(path: str) -> np.ndarray:
    """How many normalised characters each piece takes. A character spelt in byte pieces counts for its first."""
    model = piece_model(path)
    if not any(model.is_byte(i) for i in range(model.get_piece_size())):
        raise ValueError("the model has no byte pieces, so an unknown piece's length is not known")
    out = np.zeros(model.get_piece_size(), np.int64)
    for i in range(len(out)):
        piece = model.id_to_piece(i)
        out[i] = (int(piece[3:5], 16) & 0xC0 != 0x80) if model.is_byte(i) else len(piece)
    return out


def _sources(path: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The source character of every normalised one, counted over ``" ".join(texts)``; where each
    text starts among the normalised characters; and where it starts among the source ones."""
    model = piece_model(path)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(sizes) - sizes
    if not joins_words(path):  # the blanks between texts stand for those put before each
        return np.array(model.normalize(" ".join(texts), with_offsets=True)[1]), starts, starts
    widths, sources = id_lists([model.normalize(t, with_offsets=True)[1] for t in texts])
    return sources + np.repeat(starts, widths), np.cumsum(widths) - widths, starts


def _encode_aligned(path: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token counts, ids, and the first and end byte of each piece in its own string.

    A piece that starts with the blank put before the string starts at -1.
    """
    advance = _advances(path)
    sizes, ids = id_lists(piece_model(path).encode(texts, num_threads=1))
    string = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(advance[ids])
    before = np.concatenate([[0], ends])[np.cumsum(sizes) - sizes]
    to = ends - before[string]
    begin = to - np.maximum(advance[ids], 1)  # later bytes of a character share its span
    sources, normal, source = _sources(path, texts)
    raw = np.frombuffer(" ".join(texts).encode(), np.uint8)
    lead = np.flatnonzero(np.append((raw & 0xC0) != 0x80, True))  # first byte of each character, then the end
    first = lead[source][string]
    return sizes, ids, np.where(begin == 0, -1, lead[sources[normal[string] + begin]] - first), lead[sources[normal[string] + to]] - first


@functools.cache
def _span_encoder(path: str) -> ChunkEncoder:
    joined = joins_words(path)
    return ChunkEncoder(lambda texts: _encode_aligned(path, texts), pieces=not joined, whole=joined)


def piece_spans(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text where its pieces start (and the end); for each piece its id, first byte and end byte."""
    starts, chunk, (ids, begins, ends) = _span_encoder(path).columns(texts)
    blank = chunk != 0  # all chunks but a text's first were encoded without their blank
    return starts, ids, np.maximum(chunk + begins + blank, 0), chunk + ends + blank


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per input row: its id, the piece ``ids`` of the whole text as the model's own
    encoder gives them, and each piece's source bytes ``begins`` (inclusive) and ``ends``.

    Pieces made of single bytes of one character share that character's span; a blank that the
    model adds has an empty one. Null texts count as empty and give empty arrays, repeated rows
    are encoded each, null row ids are kept, and other columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(text_column(batch.column(1)), ENCODED_BYTES):
                starts, *columns = piece_spans(model, texts)
                lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(c, pa.int32())) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *lists], names=[id_column, "ids", "begins", "ends"])

    return docs.select(id_column, text_column_name).mapInArrow(encode, f"`{id_column}` {id_type}, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: str, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``encode_pieces``: its id, ``ids`` and the ``decoded`` text of those ids."""
    id_type = encoded.schema[id_column].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_model(model)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                texts = decoder.decode(rows.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], names=[id_column, "ids", "decoded"])

    return encoded.select(id_column, "ids").mapInArrow(decode, f"`{id_column}` {id_type}, ids array<int>, decoded string")
