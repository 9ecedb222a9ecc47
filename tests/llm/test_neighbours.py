"""Neighbours against measuring every pair, on vectors made up for the test and on the given ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import neighbours


def brute_force(rows, k):
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    ids, x = np.array([i for i, _ in rows]), np.array([v / np.linalg.norm(v) for _, v in rows])
    found = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = (x * x[i]).sum(1).round(12)
        order = [j for j in np.lexsort([ids, -scores]) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def by_query(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(found[r.query_id])
    return found


def test_copies_go_by_id_and_odd_vectors_stay_out(spark):
    draw = np.random.default_rng(1)
    copy = [1.0, 2.0, 3.0, 4.0]
    rows = [(i, copy if i % 3 == 0 else draw.normal(size=4).tolist()) for i in range(700)]
    rows += [(1000, None), (1050, [0.0] * 4), (1100, [1.0, None, 2.0, 3.0]), (1150, [float("nan")] * 4), (None, copy), (1200, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = by_query(neighbours.nearest(docs, F.col("vec_id") % 50 == 0, probed=32))
    want = brute_force(rows, 5)
    assert found.keys() == want.keys()
    assert all([i for i, _ in found[q]] == [i for i, _ in want[q]] for q in want if q % 3 == 0)


def test_few_vectors_are_all_returned(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 3.0])], "vec_id long, embedding array<float>")
    assert by_query(neighbours.nearest(docs, F.col("vec_id") == 0)) == {0: [(2, pytest.approx(0.5 ** 0.5)), (1, 0.0)]}
    assert neighbours.nearest(docs.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(docs.limit(1), F.lit(True)).count() == 0


def test_recall_on_given_vectors(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()]
    found, want = by_query(neighbours.nearest_vectors(spark, f"{data_dir}/sf0.1")), brute_force(rows, 5)
    assert {q: len(x) for q, x in found.items()} == {q: 5 for q in want}
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.93 * 5 * len(want)
