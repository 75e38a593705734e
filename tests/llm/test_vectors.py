import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import VECTORS, rows_of
from voltstar.llm.components import connected_components
from voltstar.llm.vector_dedup import group_near_vectors
from voltstar.llm.vector_search import ListIndex, fit_lists, search_vectors

ODD = [None, [], [0.0] * 16, [1.0] * 15, [1.0] * 15 + [None], [float("nan")] + [1.0] * 15, [float("inf")] * 16]


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [x if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)], VECTORS)


def test_components(spark):
    pick = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in pick.integers(0, 200, (120, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    group = {}
    for a, b in links:
        if a != b:
            low, high = sorted((group.setdefault(a, a), group.setdefault(b, b)))
            group = {n: low if g == high else g for n, g in group.items()}
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5))
    assert sorted(map(tuple, got.collect())) == sorted(group.items())


def test_near_vectors(spark):
    pick = np.random.default_rng(2)
    centres = pick.standard_normal((40, 16))
    vectors = np.vstack([centres, centres[:20] + 0.05 * pick.standard_normal((20, 16)), centres[0] * np.ones((30, 1)) * pick.uniform(0.1, 9, (30, 1))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    group = np.arange(len(near))
    for _ in range(9):
        group = np.array([group[row].min() for row in near])
    want = [(i, int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(near))]
    want += [(100 + i, 0, 100 + i, True) for i in range(len(ODD))]
    got = group_near_vectors(table(spark, vectors).union(table(spark, ODD, 100)))
    assert sorted(map(tuple, got.collect())) == want


def test_equal_vectors_are_compared_once(spark):
    axis, near, apart = [1.0] + [0.0] * 15, [1.0, 0.1] + [0.0] * 14, [0.0, 0.0, 1.0] + [0.0] * 13
    many = spark.range(40_000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, axis)).alias("embedding"), F.lit("x").alias("text"))
    others = table(spark, [near, near, apart, [0.0] * 16, [0.0] * 16], 50_000)
    got = group_near_vectors(many.toDF(*others.columns).union(others)).groupBy("n_links", "component_id", "kept").count().collect()
    assert sorted(map(tuple, got)) == [
        (0, 50_002, True, 1), (0, 50_003, True, 1), (0, 50_004, True, 1),  # zero vectors are linked with nothing
        (40_001, 0, False, 40_001), (40_001, 0, True, 1),
    ]


def test_near_vectors_of_odd_tables(spark):
    assert group_near_vectors(table(spark, [])).count() == 0
    same = table(spark, [[1, 2]]).union(table(spark, [[1, 2]])).union(table(spark, [[2, 4]], 4)).union(spark.createDataFrame([(None, [1.0, 2.0], "x")], VECTORS))
    assert rows_of(group_near_vectors(same)) == [(0, 1, 0, True), (4, 1, 0, False)]


def test_search_reaches_its_recall(spark):
    pick = np.random.default_rng(3)
    vectors = pick.standard_normal((3000, 16)) * pick.uniform(0.5, 2, (3000, 1))
    rows = table(spark, vectors)
    got = {}
    for r in search_vectors(rows, rows.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    found = 0
    for q, hits in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert len(hits) == 10 and all(abs(scores[v] - s) < 1e-9 for v, s in hits)
        assert [s for _, s in hits] == sorted((s for _, s in hits), reverse=True)
        found += len({v for v, _ in hits} & set(np.argsort(-scores)[:10].tolist()))
    assert len(got) == 150 and found >= 0.9 * 1500


@pytest.mark.parametrize("groups", [0, 40])
def test_lists_leave_vectors_unscored(groups):
    pick = np.random.default_rng(4)
    vectors = pick.standard_normal((6000, 32))
    if groups:
        vectors = 0.3 * vectors + pick.standard_normal((groups, 32))[pick.integers(0, groups, 6000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = fit_lists(vectors[:4000], 1.0, 32, 10)
    row, home = index.homes(vectors)
    member = np.zeros((6000, 32), bool)
    member[row, home] = True
    assert member.any(axis=1).all() and (groups or len(row) > 6000)  # without clear groups some lie near a boundary
    queries = vectors[4000:4300]
    read = np.zeros((300, 32), bool)
    read[index.search(queries)] = True
    assert (read @ member.sum(axis=0)).mean() < (0.4 if groups else 1.0) * 6000
    nearest = np.argsort(-(queries @ vectors.T), axis=1)[:, 1:11]
    assert (member[nearest] & read[:, None, :]).any(axis=2).mean() > 0.95


def test_a_search_from_a_small_list_takes_others_too(spark):
    index = ListIndex(np.array([[0.0, 1, 0], [0, 2, 0], [0, 9, 0]]), np.array([[1], [2], [0]]), 9.0, ratio=1.1)
    sizes = np.array([3, 4, 90])
    for wanted, lists in ((3, [0]), (5, [0, 1]), (50, [0, 1, 2]), (500, [0, 1, 2])):
        assert [at.tolist() for at in index.search_for(np.array([[0.0, 1]]), sizes, wanted)] == [[0] * len(lists), lists]
    # Three vectors far from all others: each finds them all the same.
    pick = np.random.default_rng(6)
    vectors = np.vstack([pick.standard_normal((2000, 8)), 50 + 0.01 * pick.standard_normal((3, 8))])
    rows = table(spark, vectors)
    assert search_vectors(rows, rows.where("vec_id >= 1990"), k=15).groupBy("query_id").count().where("count = 15").count() == 13


def test_search_ties_and_odd_rows(spark):
    rows = table(spark, [[1.0] * 16] * 9).union(table(spark, ODD, 100))
    got = search_vectors(rows, rows.where("vec_id IN (2, 100, 102)"), k=4).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(2, 1, 0, 16.0), (2, 2, 1, 16.0), (2, 3, 3, 16.0), (2, 4, 4, 16.0)]
    few = table(spark, [[1.0, 0.0], [0.5, 1.0]])
    assert sorted(tuple(r) for r in search_vectors(few, few, k=20).collect()) == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert search_vectors(table(spark, []), table(spark, []), k=3).count() == 0
