import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.vp_tree import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, v int, shard int"


def _rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * 3
    vectors = (centres[rng.integers(0, 6, 1500)] + rng.normal(size=(1500, 8))).astype(np.float32)
    vectors[200:900:2] = vectors[200]  # many copies, some of them queries
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


def _nearest(rows, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            scores = np.einsum("nd,d->n", vectors, v)
            order = [j for j in np.lexsort((ids, -np.round(scores, 9))) if ids[j] != i][:k]
            yield from ((i, rank, ids[j], scores[j]) for rank, j in enumerate(order, 1))


def test_exact_search_equals_brute_force(spark):
    rows = _rows()
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [None] * 8), (2060, [float("nan")] * 8), (2080, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([(*r, "x", 1, 2) for r in rows + odd], SCHEMA)
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, shard_rows=400).orderBy("query_id", "rank").collect()
    want = list(_nearest(rows, 20))
    assert [r[:3] for r in got] == [w[:3] for w in want]
    assert np.allclose([r.score for r in got], [w[3] for w in want], rtol=1e-12)


def test_a_smaller_reach_finds_most(spark):
    rows = _rows()
    vectors = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, reach=0.5).collect()
    want = {w[:3:2] for w in _nearest(rows, 20)}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "", 0, 0), (1, [-1.0, 0.0], "", 0, 0), (0, [1.0, 0.0], "", 0, 0)], SCHEMA)
    got = nearest_vectors(few, F.col("vec_id") % 20 == 0).distinct().collect()
    assert {r[2:] for r in got} == {(1, -1.0)}
    assert nearest_vectors(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0
