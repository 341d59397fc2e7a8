"""Nearest vectors by vantage-point trees.

The vectors are dealt into shards of bounded size and each shard gets a tree. A node splits its vectors
by their distance from one of them; the triangle inequality tells which side can hold nearer vectors than
those found. One more component, which gives all vectors the same length, makes the largest inner product
the smallest distance.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import materialize

SHARD_ROWS = 8192
LEAF_ROWS = 256
QUERY_BLOCK = 512
#: Part of the distance to the worst of the nearest found within which the far side is still searched.
#: At 1 the search is exact.
REACH = 1.0


class Tree:
    """``vectors`` in the order of the leaves; a node is (vantage point, radius, near, far) or a slice."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        lengths = np.einsum("nd,nd->n", vectors, vectors)
        self.longest = longest
        rest = np.sqrt(np.maximum(longest**2 - lengths, 0))
        self.points = np.column_stack([vectors, rest])
        self.order: list[np.ndarray] = []
        self.placed = 0
        self.root = self._split(np.arange(len(ids)), np.random.default_rng(len(ids)))
        order = np.concatenate(self.order)
        self.ids, self.vectors = ids[order], np.ascontiguousarray(vectors[order])
        del self.points, self.order

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(data))
        return tree

    def _split(self, rows: np.ndarray, rng: np.random.Generator) -> tuple:
        if len(rows) > LEAF_ROWS:
            vantage = self.points[rng.choice(rows)]
            away = np.linalg.norm(self.points[rows] - vantage, axis=1)
            radius = float(np.median(away))
            near = away <= radius
            if near.all():  # many equal vectors, or equally distant ones
                near = away < radius
            if near.any() and not near.all():
                inner, outer = away[near].max(), away[~near].min()
                return vantage, float(inner), float(outer), self._split(rows[near], rng), self._split(rows[~near], rng)
        self.order.append(rows)
        self.placed += len(rows)
        return self.placed - len(rows), self.placed

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest of each query, nearest first; missing ones are -inf."""
        lengths = np.einsum("nd,nd->n", queries, queries)
        points = np.column_stack([queries, np.zeros(len(queries))])
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        scores = np.full((len(queries), k), -np.inf)

        def visit(node: tuple, q: np.ndarray) -> None:
            if len(node) == 2:
                part = slice(*node)
                # This sum has one order for all pairs, so equal vectors get equal scores.
                new = np.einsum("qd,nd->qn", queries[q], self.vectors[part])
                new[query_ids[q][:, None] == self.ids[part]] = -np.inf
                better = (new >= scores[q, -1:]).any(axis=1)
                q, new = q[better], new[better]
                every = np.concatenate([scores[q], new], axis=1)
                ids = np.concatenate([found[q], np.broadcast_to(self.ids[part], new.shape)], axis=1)
                best = np.lexsort((ids, -every), axis=1)[:, :k]
                scores[q], found[q] = np.take_along_axis(every, best, 1), np.take_along_axis(ids, best, 1)
                return
            vantage, inner, outer, near, far = node
            away = np.linalg.norm(points[q] - vantage, axis=1)
            first = away <= (inner + outer) / 2
            for side in (first, ~first):
                if side.any():
                    own, own_away = q[side], away[side]
                    visit(near if side is first else far, own)
                    worst = np.sqrt(np.maximum(lengths[own] + self.longest**2 - 2 * scores[own, -1], 0))
                    gap = outer - own_away if side is first else own_away - inner
                    other = own[gap <= reach * worst * (1 + 1e-9) + 1e-9]
                    if len(other):
                        visit(far if side is first else near, other)

        visit(self.root, np.arange(len(queries)))
        return found, scores


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, reach: float = REACH, shard_rows: int = SHARD_ROWS,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Find the ``k`` vectors with the largest inner products for each query among all other vectors.

    ``is_query`` selects the queries. Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do those whose number of components is not the most frequent one, or rows without
    an id. A row with the query's id is never its answer. Equal scores go to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; all other vectors if there are
    fewer than ``k``. Other input columns are not read.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("query")
    ).filter(F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    rows = materialize(rows, spark, "vp_tree", "vectors", fresh=True)
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    sizes = rows.groupBy(F.size("v").alias("d")).agg(
        F.count("*").alias("n"), F.count_if("query").alias("queries"), F.sqrt(F.max(square)).alias("longest")
    )
    most = sizes.orderBy(F.desc("n"), "d").first()
    d, n, queries, longest = most or (0, 0, 0, 0.0)
    rows = rows.filter(F.size("v") == d)
    shards, blocks = n // shard_rows + 1, queries // QUERY_BLOCK + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        tree = Tree(rows["id"].to_numpy(), np.stack(rows["v"].to_numpy()), longest)
        return pd.DataFrame({"shard": [key[0]], "tree": [tree.to_bytes()]})

    trees = rows.withColumn("shard", F.pmod(F.xxhash64("id", "v"), F.lit(shards))).groupBy("shard").applyInPandas(
        build, "shard long, tree binary"
    )
    trees = materialize(trees, spark, "vp_tree", "trees", fresh=True)
    # Each block of queries meets each tree once.
    asked = (
        rows.filter("query").groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("v")).alias("vs"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vs, tree in zip(batch["ids"], batch["vs"], batch["tree"]):
                ids = np.asarray(ids)
                found, scores = Tree.from_bytes(tree).search(ids, np.asarray(vs).reshape(len(ids), -1), k, reach)
                out = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": found.ravel(), "score": scores.ravel()})
                yield out[out["score"] > -np.inf]

    found = asked.join(trees, "shard").select("ids", "vs", "tree").mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
