"""A compact histogram gradient-boosted regression tree.

``HistBooster.fit`` works on rows in memory, inside the task that fits a group's trials;
``block_booster`` fits the same trees on rows spread over a cluster. In both, features are binned
once by quantiles, each tree grows level by level from per-node gradient histograms (``np.bincount``), and splits maximise the squared-loss gain with an L2
leaf penalty (Chen and Guestrin, 2016).
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

# Cells of a joint histogram of several features at most, and rows from which on one pays.
MAX_CELLS, JOINT_ROWS = 1_100, 50_000
# Rows worked on at a time: what is held for them stays small.
CHUNK_ROWS = 1 << 16


@dataclass
class BoosterParams:
    n_trees: int = 50
    max_depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 1.0
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    n_bins: int = 32
    seed: int = 42

    @classmethod
    def from_map(cls, params: dict[str, str], seed: int = 42) -> BoosterParams:
        return cls(
            n_trees=int(params.get("n_estimators", cls.n_trees)),
            max_depth=int(params.get("max_depth", cls.max_depth)),
            learning_rate=float(params.get("learning_rate", cls.learning_rate)),
            subsample=float(params.get("subsample", cls.subsample)),
            min_child_weight=float(params.get("min_child_weight", cls.min_child_weight)),
            seed=seed,
        )


class Binner:
    """Quantile bin edges per feature; NaN gets the last bin of its own."""

    def __init__(self, X: np.ndarray, n_bins: int):
        qs = np.linspace(0.0, 1.0, n_bins + 1)[1:-1]
        self.edges = []
        for j in range(X.shape[1]):
            col = X[:, j]
            col = col[~np.isnan(col)]
            self.edges.append(np.unique(np.quantile(col, qs)) if col.size else np.empty(0))
        self.n_bins = n_bins + 1

    @classmethod
    def of_edges(cls, edges: list[np.ndarray], n_bins: int) -> Binner:
        binner = cls(np.empty((0, 0)), n_bins)
        binner.edges = edges
        return binner

    def transform(self, X: np.ndarray) -> np.ndarray:
        out = np.empty(X.shape, dtype=np.min_scalar_type(self.n_bins))
        for j, e in enumerate(self.edges):
            b = np.searchsorted(e, X[:, j], side="left")
            out[:, j] = np.where(np.isnan(X[:, j]), self.n_bins - 1, b)
        return out


def level_sums(FB: np.ndarray, local: np.ndarray, g: np.ndarray, w: np.ndarray, count: int, width: int,
               by_bin: bool) -> list[np.ndarray]:
    """Gradient and weight sums of a level's rows by node and, with ``by_bin``, by (node, feature, bin)."""
    sums = [np.bincount(local, weights=v, minlength=count) for v in (g, w)]
    if by_bin:
        # Histograms of all nodes and features in one bincount: index (node, feature, bin).
        idx = (FB + (local * width)[:, None]).ravel()
        sums += [np.bincount(idx, weights=np.repeat(v, FB.shape[1]), minlength=count * width) for v in (g, w)]
    return sums


def best_splits(p: BoosterParams, sums: list[np.ndarray], nf: int, nb: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node's split feature, -1 for none, and the last bin that goes left."""
    G, H, gl, hl = sums
    count = G.size
    gl = gl.reshape(count, nf, nb).cumsum(axis=2)
    hl = hl.reshape(count, nf, nb).cumsum(axis=2)
    gr, hr = G[:, None, None] - gl, H[:, None, None] - hl
    parent = (G**2 / (H + p.reg_lambda))[:, None, None]
    gain = gl**2 / (hl + p.reg_lambda) + gr**2 / (hr + p.reg_lambda) - parent
    gain[(hl < p.min_child_weight) | (hr < p.min_child_weight)] = 0.0
    flat = gain.reshape(count, nf * nb)
    pick = flat.argmax(axis=1)
    return np.where(flat[np.arange(count), pick] > 1e-12, pick // nb, -1), pick % nb


def next_nodes(feature: np.ndarray, threshold: np.ndarray, B: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The children that binned rows at ``node`` go to; rows at a leaf stay."""
    leaf, node = feature < 0, node.astype(np.intp)
    at = np.arange(0, B.size, B.shape[1])
    at += np.where(leaf, 0, feature)[node]
    # A leaf's bin is never above the largest number, and its only child is itself.
    right = np.take(B.reshape(-1), at) > np.where(leaf, np.iinfo(B.dtype).max, threshold).astype(B.dtype)[node]
    return np.where(leaf, np.arange(len(feature)), 2 * np.arange(len(feature)) + 1)[node] + right


def find_nodes(feature: np.ndarray, threshold: np.ndarray, B: np.ndarray, levels: int) -> np.ndarray:
    """The node that each binned row reaches after at most ``levels`` splits."""
    node = np.zeros(B.shape[0], dtype=np.int32)
    for at in range(0, len(node), CHUNK_ROWS):
        part = slice(at, at + CHUNK_ROWS)
        for _ in range(levels):
            node[part] = next_nodes(feature, threshold, B[part], node[part])
    return node


class JointBins:
    """Binned rows whose histograms are counted for several features at once.

    Features with few bins in use share one joint code, so a pass over the rows fills the histograms of all of them; each
    feature's own sums are those of the joint one over the others.
    """

    def __init__(self, B: np.ndarray, nb: int):
        self.B, self.nb = B, nb
        used = [np.flatnonzero(np.bincount(B[:, j], minlength=nb)) for j in range(B.shape[1])]
        cells, open_size = MAX_CELLS if B.shape[0] >= JOINT_ROWS else 0, 0
        self.features: list[list[int]] = []
        for j in sorted(range(len(used)), key=lambda j: len(used[j])):
            if self.features and open_size * len(used[j]) <= cells:
                self.features[-1].append(j)
                open_size *= len(used[j])
            else:
                self.features.append([j])
                open_size = len(used[j])
        self.used, self.codes = used, []
        for features in self.features:
            code = np.zeros(B.shape[0], np.min_scalar_type(math.prod(len(used[j]) for j in features)))
            for j in features:
                place = np.zeros(nb, code.dtype)
                place[used[j]] = np.arange(len(used[j]))
                code *= code.dtype.type(len(used[j]))
                code += place[B[:, j]]
            self.codes.append(code)

    def sums(self, rows: np.ndarray | slice, local: np.ndarray, g: np.ndarray, w: np.ndarray | None, count: int) -> list[np.ndarray]:
        """Gradient and weight sums by (node, feature, bin); ``w`` is None where all weights are 1."""
        out = np.zeros((2, count, self.B.shape[1], self.nb))
        for features, codes in zip(self.features, self.codes):
            shape = [count, *(len(self.used[j]) for j in features)]
            width = math.prod(shape[1:])
            joint, step = np.zeros((2, count * width)), max(CHUNK_ROWS, 4 * count * width)
            for at in range(0, len(local), step):
                part = slice(at, at + step)
                index = local[part].astype(np.intp) * width
                index += codes[part if isinstance(rows, slice) else rows[part].astype(np.intp)]
                for total, v in zip(joint, (g, w)):
                    total += np.bincount(index, weights=None if v is None else v[part], minlength=count * width)
            for o, total in zip(out, joint):
                total = total.reshape(shape)
                for at, j in enumerate(features, 1):
                    o[:, j, self.used[j]] = total.sum(axis=tuple(i for i in range(1, len(shape)) if i != at))
        return list(out)


class HistBooster:
    def __init__(self, params: BoosterParams):
        self.p = params

    def fit(self, X: np.ndarray, y: np.ndarray, binner: Binner | None = None) -> HistBooster:
        """Fit on ``X``; ``binner`` lets trials on the same rows share one binning."""
        self.binner = binner or Binner(X, self.p.n_bins)
        return self.fit_binned(JointBins(self.binner.transform(X), self.binner.n_bins), y, self.binner)

    def fit_binned(self, bins: JointBins, y: np.ndarray, binner: Binner) -> HistBooster:
        """Fit on rows that ``binner`` has binned; trials on the same rows share them."""
        p, self.binner = self.p, binner
        rng = np.random.default_rng(p.seed)
        self.base = float(y.mean()) if y.size else 0.0
        pred, chunks = np.full(y.shape, self.base), [slice(at, at + CHUNK_ROWS) for at in range(0, y.size, CHUNK_ROWS)]
        self.trees = []
        for _ in range(p.n_trees):
            drawn = [rng.random(y[part].size) < p.subsample for part in chunks] if p.subsample < 1.0 else None
            feature, threshold, value, leaf = self._grow(bins, pred - y, drawn)
            self.trees.append((feature, threshold, value))
            # Every training row's leaf is known from growing: no second walk down the tree.
            for part in chunks:
                pred[part] += (p.learning_rate * value)[leaf[part].astype(np.intp)]
        return self

    def _grow(self, bins: JointBins, g: np.ndarray, drawn: list[np.ndarray] | None):
        """One tree, level by level, from the ``drawn`` rows of each chunk; returns its arrays and every row's final node.

        In large groups only the smaller child of each split is counted: the other one has the rest of their parent.
        """
        p, n = self.p, g.size
        size = 2 ** (p.max_depth + 1) - 1
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size, dtype=np.int64)
        value = np.zeros(size)
        node = np.zeros(n, np.min_scalar_type(size))
        there, counted, above = np.ones(1, bool), np.ones(1, bool), None
        for depth in range(p.max_depth + 1 if n else 0):
            first, count = 2**depth - 1, 2**depth
            level, known = slice(first, first + count), np.flatnonzero(counted)
            if n >= JOINT_ROWS and depth == p.max_depth > 0:
                # The splits have told what each leaf holds: rows only move there.
                for at in range(0, n, CHUNK_ROWS):
                    part = slice(at, at + CHUNK_ROWS)
                    node[part] = next_nodes(feature[:first], threshold[:first], bins.B[part], node[part])
                value[level] = np.where(there & (halves[1] > 0), -halves[0] / (halves[1] + p.reg_lambda), 0.0)
                break
            place = np.full(first + count, -1)
            place[first + known] = np.arange(len(known))
            rows, local, found = [], [], list(np.zeros((2, len(known))))
            for i, at in enumerate(range(0, n, CHUNK_ROWS)):
                part = slice(at, at + CHUNK_ROWS)
                if depth:
                    node[part] = next_nodes(feature[:first], threshold[:first], bins.B[part], node[part])
                to = place[node[part].astype(np.intp)]
                taken = np.flatnonzero(to >= 0 if drawn is None else (to >= 0) & drawn[i])
                to = to[taken]
                if n < JOINT_ROWS or depth == p.max_depth:
                    for total, v in zip(found, (g[part][taken], None)):
                        total += np.bincount(to, weights=v, minlength=len(known))
                if depth < p.max_depth:
                    rows.append((at + taken).astype(np.min_scalar_type(n)))
                    local.append(to.astype(node.dtype))
            if depth < p.max_depth:
                rows, local = np.concatenate(rows), np.concatenate(local)
                by_bin = bins.sums(rows, local, g[rows], None, len(known))
                # Each feature's bins hold all rows of a node.
                found = [*(found if n < JOINT_ROWS else (b[:, 0].sum(axis=1) for b in by_bin)), *by_bin]
            sums = [np.zeros((count, *f.shape[1:])) for f in found]
            for s, f in zip(sums, found):
                s[known] = f
            if len(rest := np.flatnonzero(there & ~counted)):
                for s, a in zip(sums, above):
                    s[rest] = a[rest // 2] - s[rest ^ 1]
                # Where no rows are, nothing may be left by rounding.
                for s, weight in zip(sums[::2], sums[1::2]):
                    s[weight == 0] = 0.0
            value[level] = -sums[0] / (sums[1] + p.reg_lambda)
            if depth == p.max_depth:
                break
            feature[level], threshold[level] = best_splits(p, sums, bins.B.shape[1], bins.nb)
            split = feature[level] >= 0
            if not split.any():
                break
            there = counted = np.repeat(split, 2)
            if n >= JOINT_ROWS:
                nodes = np.arange(count)
                left = [s[nodes, feature[level]].cumsum(axis=1)[nodes, threshold[level]] for s in sums[2:]]
                halves = [np.column_stack([part, whole - part]).ravel() for part, whole in zip(left, sums)]
                fewer = 2 * left[1] <= sums[1]
                counted = there & np.column_stack([fewer, ~fewer]).ravel()
            above = sums
        return feature, threshold, value, node

    def _apply(self, tree, B: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        return value[find_nodes(feature, threshold, B, self.p.max_depth)]

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.predict_binned(self.binner.transform(X))

    def predict_binned(self, B: np.ndarray) -> np.ndarray:
        pred = np.full(B.shape[0], self.base)
        for tree in self.trees:
            pred += self.p.learning_rate * self._apply(tree, B)
        return pred

    def to_bytes(self) -> bytes:
        """The fitted model as an archive of plain arrays."""
        shape = (0, 2 ** (self.p.max_depth + 1) - 1)
        feature, threshold, value = (np.array([t[i] for t in self.trees]).reshape(-1, shape[1]) for i in range(3))
        out = io.BytesIO()
        np.savez_compressed(
            out, feature=feature, threshold=threshold, value=value, edges=np.concatenate([*self.binner.edges, np.empty(0)]),
            edge_counts=[len(e) for e in self.binner.edges], scalars=[self.base, self.p.learning_rate],
            sizes=[self.p.max_depth, self.binner.n_bins],
        )
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> HistBooster:
        saved = np.load(io.BytesIO(data), allow_pickle=False)
        depth, n_bins = saved["sizes"].tolist()
        base, rate = saved["scalars"].tolist()
        model = cls(BoosterParams(n_trees=len(saved["feature"]), max_depth=depth, learning_rate=rate))
        model.binner = Binner.of_edges(np.split(saved["edges"], np.cumsum(saved["edge_counts"])[:-1]), n_bins - 1)
        model.base, model.trees = base, list(zip(saved["feature"], saved["threshold"], saved["value"]))
        return model
