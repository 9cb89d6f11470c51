"""Exact top-k search against the full table of inner products."""

import random

import numpy as np
import pytest

from tripwise.llm import search


def by_full_table(rows, k):
    kept = {(i, tuple(int(x) for x in np.floor(64 * np.array(v)))) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for query, q in kept:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in kept if i != query and len(v) == len(q))
            found |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of very different lengths, with copies, ties and unusable ones."""
    draw = random.Random(3)
    same = [float(x) for x in range(8)]
    rows = [(i, [draw.gauss(0, draw.choice([.1, 1, 5])) for _ in range(8)]) for i in range(250)]
    rows += [(1000 + i, same) for i in range(60)] + [(1000, same), (None, same), (2000, None), (2020, [])]
    rows += [(2040, [1.0, None] + same[:6]), (2060, [float("nan")] * 8), (2080, [float("inf")] * 8), (2100, [0.0] * 8)]
    return rows + [(2120, [1.0, 2.0]), (2140, [2.0, 1.0]), (2160, [3.0])]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_ROWS": 50, "LEAST_ROWS": 20, "HEAD_ROWS": 30, "_QUERIES": 4, "_VECTORS": 16}])
@pytest.mark.parametrize("k", [1, 20])
def test_equal_to_the_full_table(spark, rows, monkeypatch, sizes, k):
    for name, value in sizes.items():
        monkeypatch.setattr(search, name, value)
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, block int, code string")
    found = [tuple(r) for r in search.top_products(df, df.where("vec_id % 20 = 0"), k).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_full_table(rows, k)


def test_scores_beyond_double_precision(spark):
    rows = [(i, [3e6 + i, 1e6 * i]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in search.top_products(df, df.where("vec_id % 20 = 0"), 5).collect()} == by_full_table(rows, 5)
    huge = spark.createDataFrame([(i, [1e15, 1e15]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [r.score for r in search.top_products(huge, huge.where("vec_id = 0")).collect()] == [(1 << 63) - 1] * 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert search.top_products(df, df).collect() == []


def test_later_vectors_are_skipped_once_too_short():
    """Vectors after a block that cannot reach the best score are never compared."""
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(6000, 8)) * 64)
    vectors[4096:] = 0
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    matches = search.BestMatches(vectors[:5], np.full(5, -np.inf), 3, np.eye(8))
    seen = []
    whole = matches._open_pairs
    matches._open_pairs = lambda turned, left: seen.append(len(turned)) or whole(turned, left)
    matches.add(vectors, np.arange(6000))
    assert sum(seen) <= 4096
    assert (matches.score.reshape(5, 3) == -np.sort(-(vectors[:5] @ vectors.T), axis=1)[:, :3]).all()
