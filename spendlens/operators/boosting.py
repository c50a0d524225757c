"""Gradient-boosted regression trees for one training group, in NumPy.

A compact implementation of Friedman's gradient boosting ("Greedy Function
Approximation: A Gradient Boosting Machine", 2001) for the forecaster's
settings: shallow trees, squared-error or quantile (pinball) loss, weighted
rows.  It runs inside one Spark task per (account, platform) group; Spark
partitions and shuffles the groups, this module only fits and scores one.

* Squared error starts from the weighted mean, fits each tree to the
  residuals and sets leaves to their weighted mean residual.
* Quantile loss at ``alpha`` starts from the weighted ``alpha``-quantile,
  fits each tree to the negative gradient (``alpha`` above the current
  prediction, ``alpha - 1`` below) and sets each leaf to the weighted
  ``alpha``-quantile of its residuals.

Split search is histogram based, as in common GBDT implementations: each
feature is binned once per fit (one bin per distinct value for the calendar
features, at most ``MAX_BINS`` row-quantile bins for spend) and every cut
between bins is scored by the weighted reduction in squared error of the
fitting target.  Ties between equally good splits go to the earlier feature
and the lower threshold, so a fit is deterministic for a given row order;
callers sort rows first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_TREES = 150
MAX_DEPTH = 2
LEARNING_RATE = 0.05
MAX_BINS = 255


@dataclass
class Ensemble:
    """A fitted ensemble; trees are stored in heap order (children of i: 2i+1, 2i+2)."""

    init: float
    learning_rate: float
    feature: np.ndarray  # (n_trees, n_nodes) int, -1 marks a leaf
    threshold: np.ndarray  # (n_trees, n_nodes) float
    value: np.ndarray  # (n_trees, n_nodes) float, leaf values
    train_loss: np.ndarray  # training loss after the first and after the last tree
    train_pred: np.ndarray | None = None  # predictions on the training rows

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=np.float64)
        out = np.full(X.shape[0], self.init, dtype=np.float64)
        for t in range(self.feature.shape[0]):
            out += self.learning_rate * _tree_predict(self.feature[t], self.threshold[t], self.value[t], X)
        return out


def _tree_predict(feature, threshold, value, X):
    node = np.zeros(X.shape[0], dtype=np.int64)
    rows = np.arange(X.shape[0])
    for _ in range(MAX_DEPTH + 1):
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            break
        go_left = X[rows, np.where(inner, f, 0)] <= threshold[node]
        node = np.where(inner, np.where(go_left, 2 * node + 1, 2 * node + 2), node)
    return value[node]


def weighted_quantile(values: np.ndarray, weights: np.ndarray, alpha: float) -> float:
    """Smallest value whose cumulative weight reaches ``alpha`` of the total."""
    if values.size == 0:
        return 0.0
    order = np.argsort(values, kind="mergesort")
    v, cw = values[order], np.cumsum(weights[order])
    idx = int(np.searchsorted(cw, alpha * cw[-1], side="left"))
    return float(v[min(idx, v.size - 1)])


class _Features:
    """Per feature: each row's bin, and the lowest and highest value in every bin.

    A feature with at most ``max_bins`` distinct values gets one bin per
    value, so its splits are exact.  A feature with more (spend) is cut at
    row quantiles into at most ``max_bins`` bins, and splits fall midway
    between the highest value of one bin and the lowest of the next.
    """

    def __init__(self, X: np.ndarray, max_bins: int = MAX_BINS):
        self.lo, self.hi, self.codes = [], [], []
        for f in range(X.shape[1]):
            x = X[:, f]
            u, c = np.unique(x, return_inverse=True)
            if u.size > max_bins:
                edges = np.unique(np.quantile(x, np.linspace(0.0, 1.0, max_bins + 1)[1:-1]))
                c = np.searchsorted(edges, x, side="right")
                order = np.argsort(c, kind="mergesort")
                cs, xs = c[order], x[order]
                starts = np.r_[0, np.nonzero(cs[1:] != cs[:-1])[0] + 1]
                k = int(cs[-1]) + 1
                lo, hi = np.zeros(k), np.zeros(k)
                lo[cs[starts]] = np.minimum.reduceat(xs, starts)
                hi[cs[starts]] = np.maximum.reduceat(xs, starts)
                self.lo.append(lo)
                self.hi.append(hi)
            else:
                self.lo.append(u)
                self.hi.append(u)
            self.codes.append(np.asarray(c, dtype=np.int64))


def _histograms(feats: _Features, idx, wt: np.ndarray, w: np.ndarray, unit: bool):
    """Per feature: summed weight and summed weighted target per bin, over rows ``idx`` (None = all)."""
    out = []
    gi = wt if idx is None else wt[idx]
    wi = None if unit else (w if idx is None else w[idx])
    for f, codes in enumerate(feats.codes):
        k = feats.lo[f].size
        c = codes if idx is None else codes[idx]
        hw = np.bincount(c, minlength=k).astype(np.float64) if unit else np.bincount(c, weights=wi, minlength=k)
        out.append((hw, np.bincount(c, weights=gi, minlength=k)))
    return out


def _best_split(feats: _Features, hists):
    """Best (feature, threshold, gain) from per-feature histograms, or None.

    Every cut between consecutive bins present in the node is scored by the
    reduction in weighted squared error of the fitting target.
    """
    best = None
    for f, (hw_all, hg_all) in enumerate(hists):
        present = np.nonzero(hw_all > 0.5 * 1e-12)[0]
        if present.size < 2:
            continue
        cw = np.cumsum(hw_all[present])
        cg = np.cumsum(hg_all[present])
        tw, tg = cw[-1], cg[-1]
        wl, gl = cw[:-1], cg[:-1]
        wr, gr = tw - wl, tg - gl
        gain = gl * gl / wl + gr * gr / wr - tg * tg / tw
        j = int(np.argmax(gain))
        g = float(gain[j])
        if g > 1e-12 * max(1.0, abs(tg * tg / tw)) and (best is None or g > best[2]):
            best = (f, 0.5 * (feats.hi[f][present[j]] + feats.lo[f][present[j + 1]]), g)
    return best


def _leaf_quantile(values: np.ndarray, weights: np.ndarray | None, alpha: float) -> float:
    if weights is None:
        n = values.size
        i = min(max(int(np.ceil(alpha * n)) - 1, 0), n - 1)
        return float(np.partition(values, i)[i])
    return weighted_quantile(values, weights, alpha)


def fit(
    X: np.ndarray,
    y: np.ndarray,
    w: np.ndarray | None = None,
    loss: str = "squared_error",
    alpha: float = 0.5,
    n_trees: int = N_TREES,
    learning_rate: float = LEARNING_RATE,
) -> Ensemble:
    """Fit a boosted ensemble of depth-2 trees."""
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n = y.size
    w = np.ones(n) if w is None else np.asarray(w, dtype=np.float64)
    unit = bool(np.all(w == 1.0))
    n_nodes = 2 ** (MAX_DEPTH + 1) - 1
    feature = np.full((n_trees, n_nodes), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, n_nodes))
    value = np.zeros((n_trees, n_nodes))
    losses = np.zeros(2)
    if n == 0:
        return Ensemble(0.0, learning_rate, feature, threshold, value, losses)

    quantile = loss == "quantile"
    init = weighted_quantile(y, w, alpha) if quantile else float(np.average(y, weights=w))
    pred = np.full(n, init)
    feats = _Features(X)
    all_rows = np.arange(n)

    for t in range(n_trees):
        resid = y - pred
        target = np.where(resid > 0, alpha, alpha - 1.0) if quantile else resid
        wt = target if unit else target * w
        leaves = []
        # (node, rows, depth, histograms); rows None means every row
        stack = [(0, None, 0, _histograms(feats, None, wt, w, unit))]
        while stack:
            node, idx, depth, hists = stack.pop()
            split = _best_split(feats, hists) if depth < MAX_DEPTH else None
            if split is None:
                leaves.append((node, all_rows if idx is None else idx))
                continue
            f, thr, _ = split
            feature[t, node] = f
            threshold[t, node] = thr
            rows = all_rows if idx is None else idx
            go_left = X[rows, f] <= thr
            left, right = rows[go_left], rows[~go_left]
            if depth + 1 < MAX_DEPTH:
                # Histogram of the smaller child; the sibling's is the parent's minus it.
                small, large = (left, right) if left.size <= right.size else (right, left)
                hs = _histograms(feats, small, wt, w, unit)
                hl = [(pw - sw, pg - sg) for (pw, pg), (sw, sg) in zip(hists, hs)]
                h_left, h_right = (hs, hl) if small is left else (hl, hs)
            else:
                h_left = h_right = None
            stack.append((2 * node + 2, right, depth + 1, h_right))
            stack.append((2 * node + 1, left, depth + 1, h_left))
        step = np.empty(n)
        for node, idx in leaves:
            r = resid[idx]
            if quantile:
                v = _leaf_quantile(r, None if unit else w[idx], alpha)
            else:
                v = float(r.mean()) if unit else float(np.average(r, weights=w[idx]))
            value[t, node] = v
            step[idx] = v
        pred = pred + learning_rate * step
        if t == 0 or t == n_trees - 1:
            r = y - pred
            if quantile:
                loss_t = float(np.average(np.where(r > 0, alpha * r, (alpha - 1.0) * r), weights=w))
            else:
                loss_t = float(np.average(r * r, weights=w))
            losses[0 if t == 0 else 1] = loss_t
    if n_trees == 1:
        losses[1] = losses[0]
    return Ensemble(init, learning_rate, feature, threshold, value, losses, pred)
