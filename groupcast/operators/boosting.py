"""A small second-order gradient-boosted tree classifier in NumPy.

Written from Chen and Guestrin (2016): logistic loss, trees grown level by
level on histogram bins of each feature, split gain
``G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda)``, leaf weight
``-G/(H+lambda)`` shrunk by the learning rate, and a learned default
direction for missing values.  Features are min-max scaled with the ranges
of the data partition the model belongs to; the ranges travel inside the
artefact, so an artefact scores on its own.

Artefacts are plain NumPy arrays in an ``.npz`` archive, never a pickle, and
are loaded with ``allow_pickle=False``.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

MODEL_FEATURES = ["NumTimesPrg", "Age", "PlGlcConc", "BloodP", "SkinThick", "TwoHourSerIns", "BMI", "DiPedFunc"]

#: Rows that are scored together: few enough to stay in a core's cache.
SCORED_ROWS = 8192


@dataclass
class BoostParams:
    eta: float = 0.2
    max_depth: int = 6
    rounds: int = 100
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 256


def scale(X: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Min-max scaling; a zero range divides by 1.  NaN stays NaN."""
    span = np.where(hi > lo, hi - lo, 1.0)
    return (X - lo) / span


def _bin_edges(X: np.ndarray, max_bins: int) -> list[np.ndarray]:
    edges = []
    qs = np.linspace(0, 1, max_bins + 1)[1:-1]
    for j in range(X.shape[1]):
        col = X[:, j]
        col = col[~np.isnan(col)]
        if len(col) == 0:
            edges.append(np.empty(0))
            continue
        uniq = np.unique(col)
        if len(uniq) <= max_bins:
            cuts = (uniq[:-1] + uniq[1:]) / 2.0
        else:
            cuts = np.unique(np.quantile(col, qs))
        edges.append(cuts)
    return edges


class Ensemble:
    """Fitted trees as flat arrays; node ``-1`` feature marks a leaf."""

    def __init__(self, lo, hi, base_margin, feature, threshold, left, right, default_left, value, roots):
        self.lo = np.asarray(lo, dtype=float)
        self.hi = np.asarray(hi, dtype=float)
        self.base_margin = float(base_margin)
        self.feature = np.asarray(feature, dtype=np.int32)
        self.threshold = np.asarray(threshold, dtype=float)
        self.left = np.asarray(left, dtype=np.int32)
        self.right = np.asarray(right, dtype=np.int32)
        self.default_left = np.asarray(default_left, dtype=bool)
        self.value = np.asarray(value, dtype=float)
        self.roots = np.asarray(roots, dtype=np.int32)
        # For scoring, a leaf leads to itself, so that every row takes the same number of steps.
        inner, itself = self.feature >= 0, np.arange(len(self.feature))
        self._tested = np.where(inner, self.feature, 0).astype(np.intp)
        self._next = np.column_stack([np.where(inner, self.left, itself), np.where(inner, self.right, itself)]).ravel().astype(np.intp)
        self._steps, level = 0, self.roots[inner[self.roots]]
        while len(level):
            self._steps += 1
            below = np.concatenate([self.left[level], self.right[level]])
            level = below[inner[below]]

    # -- scoring ----------------------------------------------------------
    def margin(self, X_raw: np.ndarray) -> np.ndarray:
        X = scale(np.asarray(X_raw, dtype=float), self.lo, self.hi)
        parts = [self._margin(X[start : start + SCORED_ROWS]) for start in range(0, len(X), SCORED_ROWS)]
        return np.concatenate(parts) if parts else np.empty(0)

    def _margin(self, X: np.ndarray) -> np.ndarray:
        n, d = X.shape
        out = np.full(n, self.base_margin)
        values, first = X.ravel(), np.arange(n) * d
        missing = bool(np.isnan(values).any())
        for root in self.roots:
            node = np.full(n, root, dtype=np.intp)
            for _ in range(self._steps):
                x = values.take(first + self._tested.take(node))
                go_left = x < self.threshold.take(node)
                if missing:
                    go_left |= np.isnan(x) & self.default_left.take(node)
                node = self._next.take(2 * node + ~go_left)
            out += self.value.take(node)
        return out

    def predict_proba(self, X_raw: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.margin(X_raw)))

    def predict(self, X_raw: np.ndarray) -> np.ndarray:
        return (self.predict_proba(X_raw) > 0.5).astype(np.int32)

    # -- storage ----------------------------------------------------------
    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez_compressed(
            buf,
            lo=self.lo, hi=self.hi, base_margin=np.array([self.base_margin]),
            feature=self.feature, threshold=self.threshold, left=self.left, right=self.right,
            default_left=self.default_left, value=self.value, roots=self.roots,
        )
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, blob: bytes) -> "Ensemble":
        with np.load(io.BytesIO(bytes(blob)), allow_pickle=False) as z:
            return cls(
                z["lo"], z["hi"], z["base_margin"][0], z["feature"], z["threshold"],
                z["left"], z["right"], z["default_left"], z["value"], z["roots"],
            )


def _binned(X: np.ndarray, edges: list[np.ndarray], missing_bin: int) -> np.ndarray:
    """One row of bin numbers per feature, in as few bytes as they need."""
    bins = np.empty(X.shape[::-1], dtype=np.min_scalar_type(missing_bin))
    for j in range(X.shape[1]):
        b = np.searchsorted(edges[j], X[:, j], side="right")
        b[np.isnan(X[:, j])] = missing_bin
        bins[j] = b
    return bins


def fit(X_raw: np.ndarray, y: np.ndarray, lo: np.ndarray, hi: np.ndarray, params: BoostParams = BoostParams()) -> Ensemble:
    """Fit a boosted-tree binary classifier on raw features scaled with ``lo``/``hi``."""
    X = scale(np.asarray(X_raw, dtype=float), lo, hi)
    y = np.asarray(y, dtype=float)
    n, d = X.shape
    edges = _bin_edges(X, params.max_bins)
    n_bins = max(1, max(len(e) + 1 for e in edges))
    missing_bin = n_bins
    B = n_bins + 1
    bins = _binned(X, edges, missing_bin)
    del X
    edge_lens = np.array([len(e) for e in edges])
    lam, mcw = params.reg_lambda, params.min_child_weight

    p0 = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if n else 0.5
    base_margin = float(np.log(p0 / (1 - p0)))
    margin = np.full(n, base_margin)
    feature, threshold, left, right, default_left, value, roots = [], [], [], [], [], [], []

    def new_node() -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        default_left.append(True)
        value.append(0.0)
        return len(feature) - 1

    for _ in range(params.rounds):
        prob = 1.0 / (1.0 + np.exp(-margin))
        g = prob - y
        h = np.maximum(prob * (1.0 - prob), 1e-16)
        roots.append(new_node())
        level_nodes = [roots[-1]]
        pos = np.arange(n)  # rows still inside the tree
        local = np.zeros(n, dtype=np.int64)  # their node, as an index into level_nodes
        G, H = _histograms(bins, g, h, pos, local, 1, d, B)
        for depth in range(params.max_depth + 1):
            k = len(level_nodes)
            Gt = G[:, 0, :].sum(axis=1)
            Ht = H[:, 0, :].sum(axis=1)
            if depth < params.max_depth:
                feat_k, bin_k, left_k, ok_k = _best_splits(G, H, n_bins, edge_lens, lam, mcw)
                ok_k &= Ht >= 2 * mcw
            else:
                ok_k = np.zeros(k, dtype=bool)
            split_feat = np.where(ok_k, feat_k if depth < params.max_depth else 0, -1)
            split_bin = bin_k if depth < params.max_depth else np.zeros(k, dtype=np.int64)
            split_dl = left_k if depth < params.max_depth else np.ones(k, dtype=bool)
            child_base = np.zeros(k, dtype=np.int64)
            next_nodes: list[int] = []
            leaf_values = np.zeros(k)
            for i, node in enumerate(level_nodes):
                if not ok_k[i]:
                    leaf_values[i] = params.eta * (-Gt[i] / (Ht[i] + lam))
                    value[node] = leaf_values[i]
                    continue
                j, b = int(split_feat[i]), int(split_bin[i])
                feature[node] = j
                threshold[node] = float(edges[j][b])
                default_left[node] = bool(split_dl[i])
                left[node], right[node] = new_node(), new_node()
                child_base[i] = len(next_nodes)
                next_nodes += [left[node], right[node]]
            is_split = split_feat[local] >= 0
            done = ~is_split
            if done.any():
                margin[pos[done]] += leaf_values[local[done]]
            if not next_nodes:
                break
            pos, loc = pos[is_split], local[is_split]
            rb = bins[split_feat[loc], pos]
            go_left = np.where(rb == missing_bin, split_dl[loc], rb <= split_bin[loc])
            local = child_base[loc] + np.where(go_left, 0, 1)
            level_nodes = next_nodes
            if depth + 1 == params.max_depth:
                # The last level only needs node totals for its leaf weights.
                kk = len(next_nodes)
                G = np.zeros((kk, d, B))
                H = np.zeros((kk, d, B))
                G[:, 0, 0] = np.bincount(local, weights=g[pos], minlength=kk)
                H[:, 0, 0] = np.bincount(local, weights=h[pos], minlength=kk)
            else:
                G, H = _children_histograms(G, H, split_feat >= 0, bins, g, h, pos, local, d, B)
    return Ensemble(lo, hi, base_margin, feature, threshold, left, right, default_left, value, roots)


def _histograms(bins, g, h, pos, local, k, d, B):
    """Gradient and hessian sums per (node, feature, bin) of the rows ``pos``."""
    G, H = np.empty((k, d, B)), np.empty((k, d, B))
    first, g, h = local * B, g[pos], h[pos]
    for j in range(d):
        cell = first + bins[j].take(pos)
        G[:, j] = np.bincount(cell, weights=g, minlength=k * B).reshape(k, B)
        H[:, j] = np.bincount(cell, weights=h, minlength=k * B).reshape(k, B)
    return G, H


def _children_histograms(G, H, was_split, bins, g, h, pos, local, d, B):
    """Histograms of the next level: build the smaller child of each split, subtract for the other."""
    parents_G, parents_H = G[was_split], H[was_split]
    pairs = len(parents_G)
    counts = np.bincount(local, minlength=2 * pairs).reshape(pairs, 2)
    small_is_right = counts[:, 1] < counts[:, 0]
    small_child = 2 * np.arange(pairs) + small_is_right
    is_small = np.zeros(2 * pairs, dtype=bool)
    is_small[small_child] = True
    sel = is_small[local]
    pair_of_row = local[sel] // 2
    Gs, Hs = _histograms(bins, g, h, pos[sel], pair_of_row, pairs, d, B)
    G_next = np.empty((2 * pairs, d, B))
    H_next = np.empty((2 * pairs, d, B))
    G_next[small_child], H_next[small_child] = Gs, Hs
    G_next[small_child ^ 1], H_next[small_child ^ 1] = parents_G - Gs, parents_H - Hs
    return G_next, H_next


def _best_splits(G, H, n_bins, edge_lens, lam, mcw):
    """Best split of every node of a level at once.

    Returns per node: feature, bin (go left when bin <= it), whether missing
    values go left, and whether any split has positive gain.  Ties prefer
    missing-left, then the lower feature, then the lower bin.
    """
    k, d, _ = G.shape
    if n_bins < 2:
        zeros = np.zeros(k, dtype=np.int64)
        return zeros, zeros, np.ones(k, dtype=bool), np.zeros(k, dtype=bool)
    Gt = G[:, 0, :].sum(axis=1)[:, None, None]
    Ht = H[:, 0, :].sum(axis=1)[:, None, None]
    GL = np.cumsum(G[:, :, :n_bins], axis=2)[:, :, :-1]
    HL = np.cumsum(H[:, :, :n_bins], axis=2)[:, :, :-1]
    Gm = G[:, :, n_bins][:, :, None]
    Hm = H[:, :, n_bins][:, :, None]
    valid = np.arange(n_bins - 1)[None, None, :] < edge_lens[None, :, None]
    parent = Gt**2 / (Ht + lam)
    gains = []
    for gl, hl in ((GL + Gm, HL + Hm), (GL, HL)):
        gr, hr = Gt - gl, Ht - hl
        ok = valid & (hl >= mcw) & (hr >= mcw)
        with np.errstate(invalid="ignore", divide="ignore"):
            gains.append(np.where(ok, gl**2 / (hl + lam) + gr**2 / (hr + lam) - parent, -np.inf))
    flat = np.stack(gains, axis=1).reshape(k, -1)
    best = np.argmax(flat, axis=1)
    best_gain = flat[np.arange(k), best]
    side, rest = np.divmod(best, d * (n_bins - 1))
    feat, b = np.divmod(rest, n_bins - 1)
    return feat.astype(np.int64), b.astype(np.int64), side == 0, best_gain > 1e-12


def _best_split(G, H, Gt, Ht, n_bins, edges, lam, mcw):
    """Best (feature, bin, missing-goes-left) split of one node, or None without positive gain."""
    feat, b, miss_left, ok = _best_splits(G[None], H[None], n_bins, np.array([len(e) for e in edges]), lam, mcw)
    return (int(feat[0]), int(b[0]), bool(miss_left[0])) if ok[0] else None
