"""The queries over whole tables, against the tokenizers' own libraries and plain searches."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from tests.llm.rows import documents, prose
from tests.llm.test_texts import near_groups, without_passages
from tests.llm.test_tokens import BYTES, PIECES, TEXTS, WORDS, crc, library_ids
from voltstar.llm import queries
from voltstar.llm.vocabularies import piece_model, tokenizer_path

PICK = random.Random(1)
# Made-up credentials and near misses.
SECRETS = ["".join(PICK.choice(["password", "API_KEY", "Token", "secret", " = ", ":", '"', " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abcdefghijkl", "é", "x"]) for _ in range(40)) for _ in range(150)]
ALL = [*TEXTS, *SECRETS, f"{prose(8, 30)} {prose(9, 70)}", f"{prose(9, 70)} {prose(10, 9)}", prose(2, 40).upper()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, ALL, [["aa", "bb", None][i % 3] for i in range(len(ALL))]).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def rows(df, order="doc_id"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_token_queries(spark, folder):
    ids = library_ids(BYTES, ALL)
    assert rows(queries.token_counts(spark, folder)) == [(i, len((t or "").encode()), len(x), len(x) > 1024) for i, (t, x) in enumerate(zip(ALL, ids))]
    starts = np.cumsum([0, *(len(x) + 1 for x in ids)]).tolist()
    assert rows(queries.token_files(spark, folder)) == [(i, starts[i], len(x) + 1, crc([*x, 2])) for i, x in enumerate(ids)]
    pieces = library_ids(PIECES, ALL)
    decoded = piece_model(tokenizer_path(PIECES)).decode(pieces)
    assert rows(queries.piece_round_trip(spark, folder)) == [(i, len(x), sha(",".join(map(str, x))), sha(t)) for i, (x, t) in enumerate(zip(pieces, decoded))]


def test_packed_documents(spark, folder):
    ids = [[*x, 1] for x in library_ids(WORDS, ALL)]
    reached, filled = [0] * len(ids), {}
    for r in queries.packed_documents(spark, folder).orderBy("doc_id", "start").collect():
        assert r["start"] == reached[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        reached[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == crc(ids[r["doc_id"]][r["start"] : reached[r["doc_id"]]])
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert reached == list(map(len, ids))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)]).tolist()
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_secrets(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for i, text in enumerate(ALL):
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        want.append((i, *(sum(f[1] == kind for f in found) for kind in range(3)), sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)))))
    assert [r[:5] for r in rows(queries.secrets(spark, folder))] == want
    assert all(sum(w[kind] for w in want) > 10 for kind in (1, 2, 3))


def test_duplicate_queries(spark, folder):
    assert rows(queries.repeated_passages(spark, folder)) == [(*r[:3], sha(r[3])) for r in without_passages(ALL, 50)]
    assert rows(queries.near_duplicates(spark, folder)) == near_groups(ALL, 2, 80)


def test_languages(spark, folder):
    got = rows(queries.languages(spark, folder))
    assert [r[:2] for r in got] == [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in range(len(ALL))]
    assert [r[2] == "und" for r in got] == [not any(map(str.isalpha, t or "")) for t in ALL] and all(0 <= r[3] <= 1 for r in got)


def test_vector_queries(spark, tmp_path):
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((200, 64))
    vectors[150:] = vectors[:50] + 0.1 * pick.standard_normal((50, 64))
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    near = rows(queries.near_vectors(spark, str(tmp_path)), "vec_id")
    assert near == [(i, int(i < 50 or i >= 150), i % 150, i < 150) for i in range(200)]
    found = rows(queries.nearest_vectors(spark, str(tmp_path)), ["query_id", "rank"])
    scores = vectors @ vectors.T
    assert len(found) == 200 and all(s == pytest.approx(scores[q, v]) and q != v for q, _, v, s in found)
    assert sum(v in np.argsort(-np.delete(scores[q], q))[:20] + (np.argsort(-np.delete(scores[q], q))[:20] >= q) for q, _, v, _ in found) >= 180
