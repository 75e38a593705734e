"""Clusters, codes and exact search of vectors as whole numbers, against full searches."""

import hashlib

import numpy as np
import pytest

from tests.llm.rows import VECTORS, rows_of
from tests.llm.test_vectors import ODD, table
from voltstar.llm import queries
from voltstar.llm.centroid_clusters import cluster_vectors
from voltstar.llm.sliced_search import SlicedBlock, search_exactly
from voltstar.llm.vector_codes import encode_vectors, fit_codebooks, nearest_entries


def sha(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def squares(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def moved(points, nearest, centres):
    return np.array([points[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else c for i, c in enumerate(centres)])


def full_clusters(ids, points, k, rounds, seed=1):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centres = points[first]
    for _ in range(rounds):
        centres = moved(points, squares(points, centres).argmin(axis=1), centres)
    distance = squares(points, centres)
    return distance.argmin(axis=1), distance.min(axis=1), centres


@pytest.mark.parametrize("k, spread", [(7, 1.0), (40, 0.02), (1, 1.0)])
def test_clusters_equal_a_full_search(spark, k, spread):
    pick = np.random.default_rng(k)
    # Groups around a few points, many equal vectors, and coarse numbers for plenty of ties.
    vectors = np.vstack([pick.integers(-3, 4, (6, 16)).repeat(60, axis=0) + spread * pick.standard_normal((360, 16)), np.ones((50, 16))])
    got = cluster_vectors(table(spark, vectors).union(table(spark, ODD, 1000)).repartition(5), k, rounds=4, scale=4)
    points = np.floor(vectors * 4).astype(int)
    ids, points = [*range(len(points)), 1002], np.vstack([points, np.zeros((1, 16), int)])  # the zero vector counts
    nearest, distance, centres = full_clusters(ids, points, k, 4)
    assert got.centroids == centres.tolist()
    assert sorted(map(tuple, got.rows.collect())) == list(zip(ids, nearest.tolist(), distance.tolist()))


def test_clusters_of_few_and_no_vectors(spark):
    assert cluster_vectors(table(spark, []), 3, rounds=2).rows.count() == 0
    same = table(spark, [[1, 2]]).union(table(spark, [[1, 2]])).union(spark.createDataFrame([(None, [9.0, 9.0], "x")], VECTORS))
    got = cluster_vectors(same, 5, rounds=2, scale=1)
    assert rows_of(got.rows) == [(0, 0, 0), (0, 0, 0), (None, 2, 0)] and got.centroids == [[1, 2], [1, 2], [9, 9]]
    with pytest.raises(Exception, match="may hold at most"):
        cluster_vectors(table(spark, [[1e30, 0.0]]), 1, rounds=1)


def test_trie_finds_the_nearest_entries():
    pick = np.random.default_rng(5)
    parts, entries = pick.integers(-4, 5, (20_000, 6)), pick.integers(-4, 5, (30, 6))
    leaves, weights, nearest, distance, place = nearest_entries(parts, entries)
    assert len(leaves) > 4096 and len(np.unique(leaves, axis=0)) == len(leaves) and weights.sum() == len(parts)
    full = squares(parts, entries)
    assert (leaves[place] == parts).all() and (nearest[place] == full.argmin(axis=1)).all() and (distance[place] == full.min(axis=1)).all()


def test_codes_equal_a_full_search(spark):
    pick = np.random.default_rng(6)
    vectors = np.vstack([pick.standard_normal((300, 16)), np.full((40, 16), -0.5)])
    rows = table(spark, vectors).union(table(spark, ODD, 1000)).repartition(4)
    books = fit_codebooks(rows, parts=4, entries=10, rounds=3, scale=8)
    points = np.vstack([np.floor(vectors * 8).astype(int), np.zeros((1, 16), int)])
    codes, errors = np.zeros((len(points), 4), int), 0
    for p in range(4):
        part = points[:, 4 * p : 4 * p + 4]
        book = part[:10]
        for _ in range(3):
            book = moved(part, squares(part, book).argmin(axis=1), book)
        assert books[p].tolist() == book.tolist()
        codes[:, p], errors = squares(part, book).argmin(axis=1), errors + squares(part, book).min(axis=1)
    got = encode_vectors(rows, books, scale=8)
    assert got.columns == ["vec_id", "id", "code", "error"]
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got.collect()) == list(zip([*range(340), 1002], codes.tolist(), errors.tolist()))


def test_codes_of_no_vectors(spark):
    books = fit_codebooks(table(spark, []), parts=4, entries=10, rounds=3)
    assert books.size == 0 and encode_vectors(table(spark, []), books).count() == 0


@pytest.mark.parametrize("spread, slices", [(3, 6), (300, 4), (100_000, 3), (1, 1)])
def test_sliced_sums_keep_every_top_row(spread, slices):
    pick = np.random.default_rng(spread)
    values = np.vstack([pick.integers(-spread, spread + 1, (900, 9)), np.ones((130, 9), int)])
    index = SlicedBlock(values, slices)
    for query in [*values[:40], np.zeros(9, int), np.ones(9, int)]:
        scores = values @ query
        scores[3] = scores.min() - 1
        at = index.best(query, 20, [3])
        assert 3 not in at and set(np.flatnonzero(scores >= np.sort(scores)[-20])) <= set(at)


def test_exact_search_equals_a_full_one(spark, monkeypatch):
    for name, rows in (("BLOCK_ROWS", 150), ("TURN_ROWS", 20)):
        monkeypatch.setattr(f"voltstar.llm.sliced_search.{name}", rows)
    pick = np.random.default_rng(8)
    vectors = np.vstack([pick.standard_normal((400, 16)), np.full((70, 16), 0.25)])
    rows = table(spark, vectors).union(table(spark, ODD, 1000)).union(table(spark, np.full((1, 16), 9.0)))
    points, ids = np.floor(vectors * 8).astype(int), np.array([*range(470), 1002])
    points = np.vstack([points, np.zeros((1, 16), int)])
    want = []
    for q in [i for i in ids.tolist() if i % 10 == 0]:
        scores = {int(i): int(s) for i, s in zip(ids, points @ points[q]) if i != q}
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:15], 1)]
    assert sorted(map(tuple, search_exactly(rows, rows.where("vec_id % 10 = 0"), k=15, scale=8).collect())) == want


def test_exact_search_of_few_and_no_vectors(spark):
    few = table(spark, [[1.0, 0.0], [0.5, 1.0]]).union(spark.createDataFrame([(None, [1.0, 2.0], "x")], VECTORS))
    assert sorted(map(tuple, search_exactly(few, few, scale=2).collect())) == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert search_exactly(table(spark, []), table(spark, [])).count() == 0


def test_queries_of_whole_vectors(spark, tmp_path):
    pick = np.random.default_rng(9)
    vectors = pick.standard_normal((90, 64)).astype("f4").astype(float) / 8
    labels = [None if i % 7 == 0 else i % 3 for i in range(90)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))] + [(90, None, 1), (91, [None] * 64, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")

    points = np.floor(vectors * 64).astype(int)
    nearest, distance, centres = full_clusters(range(90), points, 16, 3)
    want = [(i, c, d, int(distance[nearest == c].sum()), int(distance.sum()), sha(centres[c].tolist())) for i, (c, d) in enumerate(zip(nearest.tolist(), distance.tolist()))]
    assert sorted(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect())) == want

    points, codes, errors, books = np.floor(vectors * 256).astype(int), [""] * 90, np.zeros(90, int), []
    for p in range(16):
        part = points[:, 4 * p : 4 * p + 4]
        book = part[:64]
        for _ in range(2):
            book = moved(part, squares(part, book).argmin(axis=1), book)
        books += book.ravel().tolist()
        codes = [c + f"{n:02x}" for c, n in zip(codes, squares(part, book).argmin(axis=1))]
        errors += squares(part, book).min(axis=1)
    want = [(i, codes[i], int(errors[i]), int(sum(e for e, other in zip(errors, labels) if other == labels[i])), sha(books)) for i in range(90)]
    assert sorted(map(tuple, queries.vector_codes(spark, str(tmp_path)).collect())) == want

    points = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 90, 20):
        scores = points @ points[q]
        want += [(q, rank, i, int(scores[i])) for rank, i in enumerate(sorted(set(range(90)) - {q}, key=lambda i: (-scores[i], i))[:20], 1)]
    assert sorted(map(tuple, queries.largest_products(spark, str(tmp_path)).collect())) == want
