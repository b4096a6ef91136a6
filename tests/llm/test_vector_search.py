"""Vector searches against brute force over all pairs."""

from __future__ import annotations

import numpy as np

from fuelyard.llm.neighbours import divide_lists, nearest_vectors
from fuelyard.llm.top_k import open_vectors, score_bounds, top_inner_products


def invented_vectors(n: int, width: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * rng.choice([0.05, 0.3, 1.0], size=(1, width))
    x[5:9] = x[4]
    return np.round(x, 6)


def odd_rows(width: int) -> list[tuple]:
    return [(20_000, None), (20_020, []), (20_040, [float("nan")] * width), (20_060, [None] * width), (20_080, [1.0]), (20_100, [float("inf")] * width)]


def table(spark, x: np.ndarray):
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[3].tolist())] + odd_rows(x.shape[1])
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, rank int").repartition(4)


def brute_force(x: np.ndarray, top: int) -> dict:
    out = {}
    for q in range(0, len(x), 20):
        scores = np.sum(x * x[q], axis=1)
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:top]
        out[q] = [(int(i), float(scores[i])) for i in order]
    return out


def test_bounds_hold_at_every_depth():
    x = np.floor(64 * invented_vectors(80, 6, 1))
    exact = x[:10] @ x.T
    for depth in (1, 7, 40, 80):
        low, high = score_bounds(x[:10], x, depth)
        assert (low <= exact + 1e-9).all() and (exact <= high + 1e-9).all()
    assert np.allclose(low, exact) and np.allclose(high, exact)


def test_exact_top_k(spark):
    for width in (2, 12):
        x = invented_vectors(700, width, width)
        got: dict = {}
        for r in top_inner_products(table(spark, x)).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
        assert got == brute_force(np.floor(64 * x), 20)


def test_neighbours_recall_and_scores(spark):
    x = invented_vectors(3000, 16, 4)
    got: dict = {}
    for r in nearest_vectors(table(spark, x)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    true = brute_force(x, 20)
    assert got.keys() == true.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({r.vec_id for r in got[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 20 * len(true)
    for q, found in got.items():
        assert np.allclose([r.score for r in found], [x[q] @ x[r.vec_id] for r in found], rtol=1e-12)


def test_neighbours_are_found_whatever_the_lengths_and_groups(spark):
    rng = np.random.default_rng(8)
    spread = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.7, size=(6000, 1))
    grouped = rng.normal(size=(60, 24))[rng.zipf(1.3, size=6000) % 60] + 0.4 * rng.normal(size=(6000, 24))
    for x in (spread, grouped):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
        got: dict = {}
        for r in nearest_vectors(rows, list_size=64).collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        true = brute_force(x, 20)
        assert got.keys() == true.keys()
        assert sum(len(got[q] & {i for i, _ in true[q]}) for q in true) >= 0.9 * 20 * len(true)


def test_long_lists_are_divided_around_centres_of_their_own(spark):
    x = invented_vectors(6000, 16, 6)
    x[2000:2900] = x[2000]
    rows = spark.createDataFrame([(i, "7", v.tolist()) for i, v in enumerate(x)], "vec_id bigint, list string, vector array<double>")
    asked = rows.where("vec_id % 20 = 0").selectExpr("vec_id query_id", "vector", "0D least", "0 place", "list")
    stored, placed = divide_lists(rows, asked, float(np.sqrt((x**2).sum(axis=1).max())), 32, 1.1, 40)
    sizes = {r["list"]: r["count"] for r in stored.groupBy("list").count().collect()}
    assert sum(sizes.values()) == 6000
    equal = stored.where("vec_id BETWEEN 2000 AND 2899").select("list").distinct().collect()
    assert len(equal) == 1 and all(n <= 128 for name, n in sizes.items() if name != equal[0]["list"])
    assert placed.where("place = 0").count() == 300

    got: dict = {}
    for r in nearest_vectors(table(spark, x), sample_rows=400, list_size=32).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    true = brute_force(x, 20)
    equals = set(range(2000, 2900))
    assert got.keys() == true.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len(got[q] & {i for i, _ in true[q]}) for q in true if q not in equals)
    assert hits >= 0.9 * 20 * len(true.keys() - equals)


def test_outlying_vectors_find_as_many_neighbours_as_others(spark):
    x = np.round(0.05 * np.random.default_rng(5).normal(size=(2000, 16)), 6)
    for i in range(6):
        x[20 * i] = 4 * np.eye(16)[i]
    x[1000:1005] = 4 * np.eye(16)[9]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(rows).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == {q: 20 for q in range(0, 2000, 20)}


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(few).collect()] == [(0, 1, 1)]
    assert sorted((r.rank, r.vec_id, r.score) for r in top_inner_products(few).collect()) == [(1, 1, 64 * 32), (2, 2, 0)]
    assert nearest_vectors(few.limit(0)).count() == 0 and top_inner_products(few.limit(0)).count() == 0


def test_queries_stop_reading_when_their_bounds_close():
    x = np.floor(64 * invented_vectors(600, 5, 3))
    q = np.concatenate([x[:30], 40 * np.eye(5)])
    depths = {}
    for i, able, share in open_vectors(q, x, 5):
        depths[i] = share
        scores = x @ q[i]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(able.tolist())
    assert sorted(depths) == list(range(35)) and min(depths.values()) < 0.5
