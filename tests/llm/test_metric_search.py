"""Largest inner products against computing all of them, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm import metric_search


def all_products(rows, k=20, every=20):
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all()]
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = []
    for j in np.flatnonzero(ids % every == 0):
        scores = (x @ x[j]).astype(int)
        others = [i for i in np.lexsort([ids, -scores]) if ids[i] != ids[j]][:k]
        found += [(int(ids[j]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(others, 1)]
    return sorted(found)


def search(spark, rows, **how):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return sorted(tuple(r) for r in metric_search.largest(vectors, F.col("vec_id") % 20 == 0, **how).collect())


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "PART", 300)
    monkeypatch.setattr(metric_search, "PAGE", 16)
    monkeypatch.setattr(metric_search, "QUERIES", 40)
    draw = np.random.default_rng(4)
    middles = draw.integers(-40, 40, size=(9, 6))
    rows = [(i, (middles[i % 9] + draw.integers(-3, 4, size=6)).astype(float).tolist()) for i in range(1500)]
    rows += [(2000 + i, [7.0, 7.0, 0.0, 0.0, 0.0, 1.0]) for i in range(700)] + [(3000, [0.0] * 6)]
    assert search(spark, rows) == all_products(rows)


def test_odd_and_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, -1.0]), (20, [0.0, 0.0]), (21, None), (40, [float("nan"), 1.0]), (60, [None, 1.0]), (80, []), (None, [1.0, 1.0]), (100, [float("inf"), 0.0])]
    assert search(spark, rows) == all_products(rows)
    assert search(spark, rows[:1]) == [] and search(spark, []) == []


def test_near_pages_alone_are_opened():
    """With vectors in clear groups, distances to the centres exclude most pages."""
    draw = np.random.default_rng(6)
    x = np.repeat(draw.integers(-500, 500, size=(40, 8)), 50, axis=0) + draw.integers(-2, 3, size=(2000, 8)).astype(float)
    length = float((x ** 2).sum(1).max())
    x = np.column_stack([x, np.sqrt(length - (x ** 2).sum(1))])
    opened = []

    class Page(metric_search._Page):
        @property
        def vectors(self):
            opened.append(self)
            return self._vectors

        @vectors.setter
        def vectors(self, value):
            self._vectors = value

    pages = []
    for i in range(0, 2000, 50):
        held = x[i:i + 50]
        far = metric_search._far(held, held[0])
        order = np.argsort(far)
        pages.append(Page({"centre": held[0], "radius": far.max(), "to_node": float(metric_search._far(held[:1], x[0])[0]), "ids": np.arange(i, i + 50)[order],
                           "vectors": held[order].ravel(), "to_centre": far[order]}))
    query = np.append(x[100, :8], 0.0)
    ids, scores = metric_search.best_first(query, 100, float(metric_search._far(query[None], x[0])[0]), np.inf, length, pages, 5)
    want = np.lexsort([np.arange(2000), -(x @ query)])
    assert ids.tolist() == [i for i in want if i != 100][:5]
    assert len(opened) < len(pages) / 2
