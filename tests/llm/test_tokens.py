import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import CLASHING, ODD_TEXTS, clashing, documents, prose, rows_of
from voltstar.llm.packing import pack, pack_documents, step_groups
from voltstar.llm.piece_spans import decode_pieces, encode_pieces, piece_spans
from voltstar.llm.token_counts import count_tokens
from voltstar.llm.token_files import TokenFile, read_token_files, write_token_files
from voltstar.llm.vocabularies import chunk_encoder, json_tokenizer, piece_model, tokenizer_path

BYTES, WORDS, PIECES = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
TEXTS = [*ODD_TEXTS, prose(1, 2500), prose(2, 40), prose(2, 40)]


def library_ids(name, texts):
    texts = [t or "" for t in texts]
    if name.endswith(".model"):
        return piece_model(tokenizer_path(name)).encode(texts)
    return [e.ids for e in json_tokenizer(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_chunked_ids_are_the_librarys(name):
    parts = [" ", "  ", "\n", "\t", "a", "The", ".", ",", "'s", "é", "▁", "12", "<|endoftext|>", "中", " ", "́", " ", "-", "Σ", "\x85", "\x00"]
    pick = np.random.default_rng(3)
    texts = [t or "" for t in TEXTS] + ["".join(pick.choice(parts, pick.integers(1, 30))) for _ in range(1500)]
    ids, starts = chunk_encoder(tokenizer_path(name)).ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == library_ids(name, texts)


def test_counts(spark):
    want = sorted((i, len((t or "").encode()), len(ids), len(ids) > 100) for i, (t, ids) in enumerate(zip(TEXTS, library_ids(BYTES, TEXTS))))
    assert sorted(map(tuple, count_tokens(clashing(spark, TEXTS), tokenizer_path(BYTES), limit=100).collect())) == want
    assert count_tokens(spark.createDataFrame([], CLASHING), tokenizer_path(BYTES)).count() == 0


def test_pieces_round_trip_and_spans(spark):
    model = tokenizer_path(PIECES)
    encoded = encode_pieces(clashing(spark, TEXTS), model)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert [ids[i] for i in range(len(TEXTS))] == library_ids(PIECES, TEXTS)
    decoded = {r["doc_id"]: r["decoded"] for r in decode_pieces(encoded, model).collect()}
    assert [decoded[i] for i in range(len(TEXTS))] == piece_model(model).decode(library_ids(PIECES, TEXTS))


def test_spans_hold_the_piece():
    texts = [t or "" for t in TEXTS]
    model = piece_model(tokenizer_path(PIECES))
    starts, ids, begins, ends = piece_spans(tokenizer_path(PIECES), pa.array(texts))
    for text, first, last in zip(texts, starts, starts[1:]):
        raw, reached = text.encode(), 0
        for i in range(first, last):
            source, piece = raw[begins[i] : ends[i]].decode(), model.id_to_piece(int(ids[i])).replace("▁", " ")
            assert begins[i] <= reached <= ends[i]
            reached = ends[i]
            if not model.is_byte(int(ids[i])):
                assert source.replace("▁", " ") in (piece, piece[1:] if i == first else piece)
        assert reached == len(raw)


def test_token_files(spark, tmp_path):
    folder = f"file://{tmp_path}/out"
    write_token_files(clashing(spark, TEXTS).repartition(3), folder, tokenizer_path(BYTES), end_id=2, length=64)
    want, at = [], 0
    for i, ids in enumerate(library_ids(BYTES, TEXTS)):
        want.append((i, at, len(ids) + 1, crc([*ids, 2])))
        at += len(ids) + 1
    assert sorted(map(tuple, read_token_files(spark, folder).collect())) == want
    masked = 0
    for path in (tmp_path / "out" / "ids").iterdir():
        file = TokenFile(f"file://{path}")
        for batch in range(file._file.num_record_batches):
            masked += sum(file._file.get_batch(batch).column(1).flatten().to_pylist())
        ids, mask = file.sequence(0)
        assert len(ids) == len(mask) == 64 and not ids.flags.owndata
    assert masked == at


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], CLASHING), f"file://{tmp_path}/out", tokenizer_path(BYTES), end_id=2)
    assert read_token_files(spark, f"file://{tmp_path}/out").count() == 0


def test_packing_places_every_id_once():
    lengths = np.random.default_rng(4).integers(1, 900, 400)
    lengths[:3] = [2048, 5000, 1]
    windows = pack(lengths, 1024)
    pieces = sorted(p for _, window in windows for p in window)
    reached = dict.fromkeys(range(len(lengths)), 0)
    for document, start, n in pieces:
        assert start == reached[document] and n > 0
        reached[document] += n
    assert list(reached.values()) == lengths.tolist()
    room = [size - sum(n for *_, n in window) for size, window in windows]
    assert min(room) == 0 and sum(r > 0 for r in room) <= 1
    groups = step_groups(windows, 16)
    cost = np.bincount(groups, [sum(n * n for *_, n in w) for _, w in windows])
    assert cost.max() < 1.3 * cost.mean()


def test_documents_go_to_windows_of_their_tier():
    pick = np.random.default_rng(5)
    lengths = np.concatenate([pick.integers(20, 250, 3000), pick.integers(260, 510, 200), pick.integers(520, 1020, 100), pick.integers(1030, 9000, 50)])
    windows = pack(lengths, 2048)
    sizes = np.array([size for size, _ in windows])
    assert set(sizes[:-6]) == {256, 512, 1024, 2048} and (sizes == 256).sum() > 500
    assert all(size == sum(n for *_, n in pieces) for size, pieces in windows[:-1])
    for size, pieces in windows[:-6]:  # the first piece opened the window
        document, start, n = pieces[0]
        assert n == 2048 or max(256, 1 << int(n - 1).bit_length()) == size
    assert sum(n for _, pieces in windows for *_, n in pieces) == lengths.sum()
    # Every step group gets its share of all tiers.
    groups = step_groups(windows, 64)
    tokens = np.bincount(groups, sizes)
    assert tokens.max() < 1.3 * tokens.mean()


def test_packed_documents(spark):
    ids = [[*x, 1] for x in library_ids(WORDS, TEXTS)]
    got = pack_documents(clashing(spark, TEXTS), tokenizer_path(WORDS), end_id=1, context=256).collect()
    assert {r["doc_id"] for r in got} == set(range(len(TEXTS)))
    assert all(r["ids_crc32"] == crc(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]) and r["doc_tokens"] == len(ids[r["doc_id"]]) for r in got)
    windows = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == windows.get(r["sequence_id"], 0)
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert sum(windows.values()) == sum(map(len, ids)) and max(windows.values()) <= 256
    assert rows_of(pack_documents(documents(spark, [None]), tokenizer_path(WORDS), end_id=1).select("length", "doc_tokens")) == [(1, 1)]
