"""Boosted trees on rows spread over a cluster.

Fits what ``HistBooster.fit`` fits on the same rows in the order of their keys: the same bins, row
samples and split rule. Rows lie in blocks; for each tree level, Spark sums the blocks' gradient
histograms for all models at once, and the splits are chosen from those sums. Results differ from a fit
in memory only by the rounding of sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.booster import Binner, BoosterParams, HistBooster, best_splits, find_nodes, level_sums
from tidemark.session import checkpoint_root, materialize

SIGN = np.uint64(1 << 63)
#: Trees after which the predictions are saved, so that a lost executor costs no more than these.
SAVED_TREES = 10


def _blocks(train: DataFrame, keys: Sequence[str], features: Sequence[str], label: str) -> tuple[RDD, int]:
    """Blocks ``(rows before it, matrix of features and label)`` in the order of the keys, and the row count."""
    order = [F.col(f"k{i}").asc_nulls_last() for i in range(len(keys))]
    values = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate([*features, label])]
    rows = train.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], *values)
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop(*[f"k{i}" for i in range(len(keys))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            X = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(X)], pa.int64()), pa.array([X.tobytes()])],
                ["part", "before", "n", "data"],
            )
            before += len(X)

    table = materialize(rows.mapInArrow(pack, "part int, before long, n long, data binary"), train.sparkSession, "boosted_trees", fresh=True)
    # A block knows its place in its partition; only the partitions' sizes are needed here.
    starts, total = {}, 0
    for part, n in table.groupBy("part").agg(F.sum("n")).orderBy("part").collect():
        starts[part] = total
        total += n
    width = len(values)
    return table.select("part", "before", "data").rdd.map(
        lambda r: (starts[r[0]] + r[1], np.frombuffer(r[2], np.float64).reshape(-1, width))
    ), total


def _add(a: dict, b: dict) -> dict:
    return {k: [x + y for x, y in zip(a[k], b[k])] if k in a and k in b else a.get(k, b.get(k)) for k in {**a, **b}}


def _summed(blocks: RDD, sums: Callable[[tuple], dict]) -> dict:
    """The sum over all blocks of what ``sums`` returns for each: arrays by key."""

    def of_part(part: Iterator[tuple]) -> Iterator[dict]:
        total: dict = {}
        for block in part:
            total = _add(total, sums(block))
        yield total

    return blocks.mapPartitions(of_part).treeReduce(_add)


def _sortable(x: np.ndarray) -> np.ndarray:
    """Integers in the order of the numbers."""
    bits = (x[~np.isnan(x)] + 0.0).view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def quantile_edges(blocks: RDD, nf: int, n_bins: int) -> list[np.ndarray]:
    """The bin edges of ``Binner``, exact: each order statistic is found byte by byte from counts."""
    qs = np.linspace(0.0, 1.0, n_bins + 1)[1:-1]
    heads = {j: np.zeros(1, np.uint64) for j in range(nf)}  # leading bytes of the wanted values
    wanted: dict[int, list[tuple[int, int]]] = {}  # (leading bytes, rank among the values that share them)
    weights = {}

    def counter(shift: int, heads: dict) -> Callable[[tuple], dict]:
        def counts(block: tuple) -> dict:
            out = {}
            for j, known in heads.items():
                x = _sortable(np.ascontiguousarray(block[1][:, j]))
                head = x >> np.uint64(shift + 8) if shift < 56 else np.zeros_like(x)
                at = np.minimum(np.searchsorted(known, head), known.size - 1)
                digit = ((x >> np.uint64(shift)) & np.uint64(255)).astype(np.int64)
                hit = known[at] == head
                out[j] = [np.bincount(at[hit] * 256 + digit[hit], minlength=256 * known.size)]
            return out

        return counts

    for shift in range(56, -1, -8):
        found = _summed(blocks, counter(shift, heads))
        for j, known in list(heads.items()):
            counts = found[j][0].reshape(-1, 256)
            if shift == 56:
                n = int(counts.sum())
                if not n:
                    del heads[j]
                    continue
                place = qs * (n - 1)
                low = np.floor(place).astype(np.int64)
                weights[j] = place - low
                wanted[j] = [(0, int(r)) for r in np.concatenate([low, np.minimum(low + 1, n - 1)])]
            ends = dict(zip(known.tolist(), counts.cumsum(axis=1)))
            narrowed = []
            for head, rank in wanted[j]:
                digit = int(np.searchsorted(ends[head], rank, side="right"))
                narrowed.append((head << 8 | digit, rank - (int(ends[head][digit - 1]) if digit else 0)))
            wanted[j] = narrowed
            heads[j] = np.unique(np.array([h for h, _ in narrowed], np.uint64))
    edges = [np.empty(0)] * nf
    for j, places in wanted.items():
        bits = np.array([h for h, _ in places], np.uint64)
        low, high = np.where(bits & SIGN, bits ^ SIGN, ~bits).view(np.float64).reshape(2, -1)
        edges[j] = np.unique([np.quantile([a, b], t) for a, b, t in zip(low, high, weights[j])])
    return edges


def _drawn(p: BoosterParams, tree: int, total: int, before: int, n: int) -> np.ndarray:
    """The weights that one generator over all rows and trees gives a block's rows."""
    if p.subsample >= 1.0:
        return np.ones(n)
    bits = np.random.PCG64(p.seed)
    bits.advance(tree * total + before)
    return (np.random.Generator(bits).random(n) < p.subsample).astype(np.float64)


def _level(params: list[BoosterParams], trees: dict, number: int, depth: int, total: int, nb: int) -> Callable[[tuple], dict]:
    """Sums of one block for the growing ``trees``, by model."""

    def sums(block: tuple) -> dict:
        before, B, y, pred = block
        FB = B + np.arange(B.shape[1], dtype=np.int64)[None, :] * nb
        first, out = 2**depth - 1, {}
        for m, (feature, threshold, _) in trees.items():
            w = _drawn(params[m], number, total, before, y.size)
            node = find_nodes(feature, threshold, B, depth)
            hist = (node >= first) & (w > 0)
            out[m] = level_sums(FB[hist], node[hist] - first, (pred[m] - y)[hist], w[hist], 2**depth,
                                B.shape[1] * nb, depth < params[m].max_depth)
        return out

    return sums


def _boosted(params: list[BoosterParams], trees: dict) -> Callable[[tuple], tuple]:
    def boosted(block: tuple) -> tuple:
        before, B, y, pred = block
        pred = pred.copy()
        for m, (feature, threshold, value) in trees.items():
            pred[m] += params[m].learning_rate * value[find_nodes(feature, threshold, B, params[m].max_depth)]
        return before, B, y, pred

    return boosted


def fit_boosters(train: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                 params: list[BoosterParams]) -> list[HistBooster]:
    """One model for each of ``params``, all fitted on the rows of ``train``."""
    raw, total = _blocks(train, keys, features, label)
    if not total:
        raise ValueError("no training rows")
    nf, models = len(features), [HistBooster(p) for p in params]
    binner = Binner.of_edges(quantile_edges(raw, nf, BoosterParams.n_bins), BoosterParams.n_bins)
    base = float(_summed(raw, lambda block: {0: [block[1][:, -1].sum()]})[0][0]) / total
    for model in models:
        model.binner, model.base, model.trees = binner, base, []
    nb, n_models = binner.n_bins, len(params)
    state = raw.map(lambda b: (
        b[0], binner.transform(b[1][:, :-1]).astype(np.min_scalar_type(nb)), b[1][:, -1], np.full((n_models, len(b[1])), base)
    )).persist(StorageLevel.MEMORY_AND_DISK)
    older = None
    checkpoint_root(train.sparkSession)  # sets the folder for the saved predictions
    for number in range(max((p.n_trees for p in params), default=0)):
        trees = {}
        for m, p in enumerate(params):
            if number < p.n_trees:
                size = 2 ** (p.max_depth + 1) - 1
                trees[m] = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int64), np.zeros(size)
        growing, depth = dict(trees), 0
        while growing:
            level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
            for m, sums in _summed(state, _level(params, growing, number, depth, total, nb)).items():
                feature, threshold, value = trees[m]
                value[level] = -sums[0] / (sums[1] + params[m].reg_lambda)
                if depth < params[m].max_depth:
                    feature[level], threshold[level] = best_splits(params[m], sums, nf, nb)
                if (feature[level] < 0).all():
                    del growing[m]
            depth += 1
            if older is not None:
                older.unpersist()
                older = None
        for m, tree in trees.items():
            models[m].trees.append(tree)
        older, state = state, state.map(_boosted(params, trees)).persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % SAVED_TREES == 0:
            state.checkpoint()
    for used in (older, state):
        if used is not None:
            used.unpersist()
    return models
