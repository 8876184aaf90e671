"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import neighbours, topk

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, many copies of one, and unusable ones."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + 0.5 * rng.normal(size=(900, 16))
    x[100:400] = x[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [None, [], [NAN] * 16, [None, *[1.0] * 15], [1.0, 2.0], [float("inf"), *[1.0] * 15]]
    rows += [(1000 + 100 * i, v, "x") for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, near string").repartition(5)


def brute(x, step, k):
    scores = x @ x.T
    return {q: sorted((-scores[q, c], c) for c in range(len(x)) if c != q)[:k] for q in range(0, len(x), step)}


def test_top_k_is_exact_with_ties(vectors):
    x, frame = vectors
    whole = topk.whole_numbers(frame)
    got: dict[int, list] = {}
    for r in topk.top_k(whole.where("vec_id % 50 = 0"), whole, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got == brute(np.floor(1024 * x).astype(np.int64), 50, 10)


def test_neighbours_recall_and_exact_scores(vectors):
    x, frame = vectors
    rows = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    found: dict[int, list] = {}
    for r in rows:
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]))
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    expected = brute(x, 20, 20)
    hits = sum(len({c for _, c in expected[q]} & set(found[q])) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))
    assert set(found) == set(expected)


def test_few_or_no_vectors(spark, vectors):
    _, frame = vectors
    for rows, found in ((frame.where("false"), 0), (frame.where("vec_id = 0"), 0), (frame.where("vec_id in (0, 1, 2)"), 2)):
        assert topk.top_k(rows.where("vec_id = 0"), rows, 10).count() == found
        assert neighbours.nearest_neighbours(rows, F.col("vec_id") == 0, 20).count() == found


def test_search_goes_on_while_it_finds_better_ones(spark):
    nodes = spark.createDataFrame([(i, [float(i + 1)]) for i in range(16)], "vec_id long, x array<float>")
    links = [(i, j, float((i + 1) * (j + 1))) for i in range(16) for j in (i + 1, i + 2) if j < 16]
    graph = spark.createDataFrame(links, "a long, b long, near double")
    found = neighbours.search(graph, nodes, nodes.where("vec_id = 0").select("vec_id"), 3)
    assert [r["b"] for r in found.orderBy(F.desc("near")).limit(3).collect()] == [15, 14, 13]


def test_graph_settles_from_a_poor_start(spark, monkeypatch):
    rng = np.random.default_rng(4)
    angles = rng.permutation(3_000) * 2 * np.pi / 3_000
    x = np.stack([np.cos(angles), np.sin(angles)], 1)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, x array<float>").cache()
    links = [(i, int(j), float(x[i] @ x[j]), True) for i in range(len(x)) for j in rng.choice(len(x), 8, replace=False) if i != j]
    start = spark.createDataFrame(links, "a long, b long, near double, fresh boolean")
    monkeypatch.setattr(neighbours, "start_graph", lambda nodes: start)
    graph = neighbours.build_graph(nodes).toPandas()
    near = np.cos(2.5 * 2 * np.pi / 3_000)  # two on either side
    assert (np.einsum("ij,ij->i", x[graph["a"]], x[graph["b"]]) > near).sum() >= 0.95 * 4 * len(x)


def test_every_vector_length_is_searched(spark):
    rng = np.random.default_rng(6)
    x = {i: rng.normal(size=8 if i % 3 else 5) for i in range(120)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()], "vec_id long, embedding array<double>").repartition(3)
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    same = lambda q: [i for i in x if i != q and len(x[i]) == len(x[q])]
    assert found == {q: sorted(same(q), key=lambda i: -(x[q] @ x[i]))[:5] for q in range(0, 120, 10)}


@pytest.mark.parametrize("apart", [1, 5])
def test_vectors_away_from_all_others_get_whole_results(spark, apart):
    rng = np.random.default_rng(7)
    x = np.concatenate([[1.0, *[0.0] * 15] + 0.01 * rng.normal(size=(4_200, 16)), [-1.0, *[0.0] * 15] + 0.01 * rng.normal(size=(apart, 16))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest_neighbours(frame, F.col("vec_id").isin(0, 4_200), 20).groupBy("query_id").count().collect()
    assert {tuple(r) for r in found} == {(0, 20), (4_200, 20)}


def test_many_neighbours(spark):
    x = np.random.default_rng(9).normal(size=(400, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(frame, F.col("vec_id") == 3, 250).count() == 250
