"""Exact and approximate vector search against full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import neighbours, topk
from starforge.llm.neighbours import nearest_neighbours
from starforge.llm.topk import top_scores


def whole_vectors(n=700, seed=4):
    rng = np.random.default_rng(seed)
    rows = [(int(i), rng.integers(-40, 40, 6).tolist()) for i in rng.permutation(n)]
    rows[100:400] = [(i, rows[50][1]) for i, _ in rows[100:400]]  # a large group of equal vectors
    return rows


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_top_scores_equal_full_comparison(spark, monkeypatch, k):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 10)
    rows = whole_vectors()
    odd = [(None, [1] * 6), (5000, None), (5020, [1, None, 1, 1, 1, 1])]
    got = top_scores(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k)
    found = {}
    for r in got.collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    vectors = {i: np.array(v) for i, v in rows}
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for i, own in found.items():
        best = sorted((-int(vectors[i] @ v), j) for j, v in vectors.items() if j != i)[:k]
        assert sorted(own) == [(n, j, -s) for n, (s, j) in enumerate(best, 1)]


def test_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        top_scores(spark.createDataFrame([(0, [10 ** 9])], "vec_id long, vector array<long>"), F.lit(True), 1)


def clustered(n=3000, seed=8):
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, n)] + 0.4 * rng.normal(size=(n, 16))).astype(np.float32)
    vectors[500:1300] = vectors[10]
    return vectors


def test_neighbours_have_exact_scores_and_good_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWD", 300)
    vectors = clustered()
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * 16), (9000, None), (9050, [0.0] * 16), (9100, [nan] * 16), (9150, [inf] * 16), (9200, [None] * 16)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    own = vectors.astype(float)
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 3000, 50))
    for i, ranked in found.items():
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        scores = own @ own[i]
        scores[i] = -2
        assert all(abs(scores[j] - s) < 1e-12 for j, s in ranked.values())
        best = np.sort(scores)[-5]
        hits += sum(s >= best - 1e-12 for _, s in ranked.values())
    assert hits >= 0.9 * 5 * len(found)
    # Of equal vectors, those with the smallest ids come first.
    assert [found[500][n][0] for n in (1, 2, 3, 4, 5)] == [10, 501, 502, 503, 504]


def test_few_rows_give_all_others(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, F.col("vec_id") == 0, 5).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 2, 1.0), (2, 1, 0.0)]
    assert nearest_neighbours(table.where("vec_id > 5"), F.lit(True), 5).count() == 0
    assert top_scores(table.where("vec_id > 5").select("vec_id", F.array(F.lit(1)).alias("vector")), F.lit(True), 5).count() == 0
