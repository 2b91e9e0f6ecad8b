"""A compact random-forest learner for one series, run inside a Spark task.

Spark groups the training rows by download and hands each group (at most a
few thousand rows: one lookback period of daily bars) to ``fit_forest`` in an
``applyInPandas`` task, so millions of small per-download models train in
parallel.  MLlib fits one model per job and would need a driver loop over
downloads; it is used for the pooled model instead.

The learner follows the usual random-forest recipe with histogram splits:
bootstrap samples, ``floor(sqrt(features))`` candidate features per node,
Gini impurity, at most ``max_bins`` split points per feature taken from the
training values, class-probability leaves averaged over trees, and impurity
importances normalized per tree and over the forest.  All trees grow
together one level at a time: sums per bin find the splits of large nodes, sorted
rows those of small ones, so the work per level is a few vector operations over
(tree, row) pairs, however many nodes they lie in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    edges: list[np.ndarray]      # split points per feature, ascending
    feature: np.ndarray          # (trees, nodes) split feature, -1 for a leaf
    threshold: np.ndarray        # (trees, nodes) bin index: left when bin <= threshold
    value: np.ndarray            # (trees, nodes) probability of class 1 at the node
    importances: np.ndarray      # (features,) normalized impurity importances
    max_depth: int
    left: np.ndarray


def split_points(X: np.ndarray, max_bins: int = 32) -> list[np.ndarray]:
    """Candidate thresholds per feature: midpoints of few values, else quantiles."""
    ordered = np.sort(X, axis=0)
    distinct = (ordered[1:] != ordered[:-1]).sum(axis=0) + 1
    quantiles = np.quantile(ordered, np.linspace(0.0, 1.0, max_bins + 1)[1:-1], axis=0)
    edges = []
    for f, count in enumerate(distinct.tolist()):
        if count <= max_bins:
            values = np.unique(ordered[:, f])
            edges.append((values[:-1] + values[1:]) / 2.0)
        else:
            q = quantiles[:, f]
            edges.append(q[np.append(True, q[1:] != q[:-1])])
    return edges


def to_bins(X: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin index of every value: the number of split points below it."""
    out = np.empty(X.shape, dtype=np.int32)
    for f, e in enumerate(edges):
        out[:, f] = np.searchsorted(e, X[:, f], side="left")
    return out


UP = 2.0 ** 26      # a sum of rows holds all of them, and those of class 1 times this; exact in doubles


def _gain(l_all: np.ndarray, l_up: np.ndarray, w_all: np.ndarray, w_up: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Impurity that splits take away, from the rows left of them and the node's own sums.

    Weighted Gini of the children is 2 * (w_up - (l_up**2 / l_all + r_up**2 / r_all)).
    """
    r_all, r_up = w_all - l_all, w_up - l_up
    with np.errstate(divide="ignore", invalid="ignore"):
        l_up *= l_up
        l_up /= l_all
        r_up *= r_up
        r_up /= r_all
    l_up += r_up
    l_up += rest
    l_up *= 2.0
    return l_up


def _best_by_histogram(bins: np.ndarray, slot: np.ndarray, weight: np.ndarray, n_bins: int, w_all: np.ndarray,
                       w_up: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best gain, candidate and threshold of each node, from sums per bin: for nodes with many rows."""
    k, S = len(bins), len(w_all)
    cell = bins + (slot * n_bins + (np.arange(k) * (S * n_bins))[:, None])
    sums = np.bincount(cell.ravel(), weights=np.tile(weight, k), minlength=k * S * n_bins).reshape(k, S, n_bins).cumsum(axis=2)
    l_up = np.floor(sums / UP)
    l_all = sums - l_up * UP
    useless = (l_all == 0) | (l_all == w_all[:, None])
    gain = _gain(l_all, l_up, w_all[:, None], w_up[:, None], rest[:, None])
    np.putmask(gain, useless, -np.inf)
    flat = gain.transpose(1, 0, 2).reshape(S, -1)
    best = np.argmax(flat, axis=1)
    return flat[np.arange(S), best], *np.divmod(best, n_bins)


def _best_by_order(bins: np.ndarray, slot: np.ndarray, mark: np.ndarray, weights: np.ndarray, n_bins: int, w_all: np.ndarray,
                   w_up: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same from sorted rows: for nodes with fewer rows than bins, where most sums would be empty.

    One number holds a row's node, bin and mark, so a plain sort lines up
    every candidate; a node's rows then lie at the same places for all of them.
    """
    (k, P), S = bins.shape, len(w_all)
    mark_bits, bin_bits = int(len(weights) - 1).bit_length(), int(n_bins - 1).bit_length()
    small = (S << (bin_bits + mark_bits)) < 2 ** 31
    key = bins.astype(np.int32 if small else np.int64)
    key <<= mark_bits
    key += ((slot << (bin_bits + mark_bits)) + mark).astype(key.dtype)
    key.sort(axis=1)
    rows = np.bincount(slot, minlength=S)
    start, place = np.cumsum(rows) - rows, np.repeat(np.arange(S), rows)
    sums = np.take(weights, key & ((1 << mark_bits) - 1)).cumsum(axis=1)
    l_up = np.floor(sums / UP)
    l_all = sums - l_up * UP
    l_all -= (np.cumsum(w_all) - w_all)[place]
    l_up -= (np.cumsum(w_up) - w_up)[place]
    key >>= mark_bits
    inside = np.zeros(key.shape, dtype=bool)        # a threshold lies behind the last row of its bin
    np.equal(key[:, 1:], key[:, :-1], out=inside[:, :-1])
    inside[:, start + rows - 1] = True
    gain = _gain(l_all, l_up, w_all[place], w_up[place], rest[place])
    np.putmask(gain, inside, -np.inf)
    tops = np.maximum.reduceat(gain, start, axis=1)
    candidate = np.argmax(tops, axis=0)
    best = tops[candidate, np.arange(S)]
    at = (candidate * P)[place] + np.arange(P)
    hits = np.flatnonzero(np.take(gain, at) == best[place])[::-1]
    first = np.zeros(S, dtype=np.int64)
    first[place[hits]] = at[hits]
    return best, candidate, np.take(key, first).astype(np.int64) & ((1 << bin_bits) - 1)


def _grow(B: np.ndarray, y: np.ndarray, W: np.ndarray, n_thresholds: np.ndarray, max_depth: int,
          max_features: int, rng: np.random.Generator):
    trees, n = W.shape
    n_features = B.shape[1]
    n_bins = int(n_thresholds.max()) + 1 if len(n_thresholds) else 1
    nodes = int(min(2 ** (max_depth + 1), 2 * max(n, 1)) - 1)     # a tree has at most one leaf per row
    feature = np.full((trees, nodes), -1, dtype=np.int32)
    threshold = np.zeros((trees, nodes), dtype=np.int32)
    left = np.zeros((trees, nodes), dtype=np.int32)
    free = np.ones(trees, dtype=np.int64)
    value = np.zeros((trees, nodes))
    gains = np.zeros((trees, n_features))
    columns = np.ascontiguousarray(B.T).ravel()
    # Every (tree, row) pair that still moves: its node's slot, its row and its mark, twice the times it was drawn plus its class.
    slot, row = np.nonzero(W)
    mark = 2 * W[slot, row].astype(np.int64) + y.astype(np.int64)[row]
    marks = np.arange(int(mark.max()) + 1)
    weights = (marks >> 1) * (1.0 + UP * (marks & 1))
    s_tree, s_node = np.arange(trees), np.zeros(trees, dtype=np.int64)
    for depth in range(max_depth + 1):
        S = len(s_tree)
        if S == 0:
            break
        weight = np.take(weights, mark)
        sums = np.bincount(slot, weights=weight, minlength=S)
        w_up = np.floor(sums / UP)
        w_all = sums - w_up * UP
        value[s_tree, s_node] = w_up / w_all
        # Nodes of one class are leaves from now on, and so are the rows in them.
        can_split = (depth < max_depth) & (w_up > 0) & (w_up < w_all)
        if not can_split.any() or n_bins < 2:
            break
        if not can_split.all():
            keep = np.flatnonzero(np.take(can_split, slot))
            slot = np.take(np.cumsum(can_split) - 1, np.take(slot, keep))
            row, mark, weight = np.take(row, keep), np.take(mark, keep), np.take(weight, keep)
            s_tree, s_node, w_all, w_up = s_tree[can_split], s_node[can_split], w_all[can_split], w_up[can_split]
            S = len(s_tree)

        draw = rng.random((S, n_features))
        chosen = (np.argpartition(draw, max_features - 1, axis=1)[:, :max_features]
                  if max_features < n_features else np.argsort(draw, axis=1))
        at = np.take(np.ascontiguousarray(chosen.T) * n, slot, axis=1)
        at += row
        bins = np.take(columns, at)
        rest = w_up * (w_all - w_up) / w_all - w_up
        if S * n_bins <= len(slot):
            best_gain, best_k, best_thr = _best_by_histogram(bins, slot, weight, n_bins, w_all, w_up, rest)
        else:
            best_gain, best_k, best_thr = _best_by_order(bins, slot, mark, weights, n_bins, w_all, w_up, rest)
        split = best_gain > 1e-12 * w_all
        best_f = chosen[np.arange(S), best_k]
        parents, s_node = s_tree[split], s_node[split]
        feature[parents, s_node] = best_f[split]
        threshold[parents, s_node] = best_thr[split]
        np.add.at(gains, (parents, best_f[split]), best_gain[split])
        # Children take the next free places of their tree, in the order of their parents.
        child = free[parents] + 2 * (np.arange(len(parents)) - np.searchsorted(parents, parents))
        left[parents, s_node] = child
        free += 2 * np.bincount(parents, minlength=trees)
        if not split.all():
            moving = np.flatnonzero(np.take(split, slot))
            slot, row, mark = np.take(slot, moving), np.take(row, moving), np.take(mark, moving)
        right = np.take(columns, np.take(best_f * n, slot) + row) > np.take(best_thr, slot)
        slot = np.take(2 * (np.cumsum(split) - 1), slot) + right
        s_tree, s_node = np.repeat(parents, 2), np.repeat(child, 2)
        s_node[1::2] += 1
    return feature, threshold, value, gains, left


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 100, max_depth: int = 10, seed: int = 42,
               max_features: int | None = None, max_bins: int = 32, chunk: int = 25) -> Forest:
    """Fit a random forest of ``n_trees`` trees of depth at most ``max_depth``."""
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, n_features = X.shape
    k = max_features or max(1, int(np.sqrt(n_features)))
    rng = np.random.default_rng(seed)
    edges = split_points(X, max_bins)
    B = to_bins(X, edges)
    n_thresholds = np.array([len(e) for e in edges], dtype=np.int64)
    parts = []
    for start in range(0, n_trees, chunk):
        t = min(chunk, n_trees - start)
        draws = rng.integers(0, n, size=(t, n))
        W = np.bincount((draws + np.arange(t)[:, None] * n).ravel(), minlength=t * n).reshape(t, n).astype(float)
        parts.append(_grow(B, y, W, n_thresholds, max_depth, k, rng))
    feature = np.concatenate([p[0] for p in parts])
    threshold = np.concatenate([p[1] for p in parts])
    value = np.concatenate([p[2] for p in parts])
    gains = np.concatenate([p[3] for p in parts])
    totals = gains.sum(axis=1, keepdims=True)
    per_tree = np.divide(gains, totals, out=np.zeros_like(gains), where=totals > 0)
    mean = per_tree.mean(axis=0)
    importances = mean / mean.sum() if mean.sum() > 0 else mean
    left = np.concatenate([p[4] for p in parts])
    return Forest(edges, feature, threshold, value, importances, max_depth, left)


def predict_proba(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Mean over trees of the leaf probability of class 1."""
    X = np.asarray(X, dtype=float)
    trees, nodes = forest.feature.shape
    m = X.shape[0]
    if m == 0:
        return np.empty(0)
    columns = np.ascontiguousarray(to_bins(X, forest.edges).T).ravel()
    # All trees lie behind each other; a leaf leads to itself, as no bin lies above its threshold.
    leaf = forest.feature.ravel() < 0
    own = np.arange(trees * nodes)
    follow = np.where(leaf, own, forest.left.ravel() + own // nodes * nodes)
    column = np.where(leaf, 0, forest.feature.ravel()).astype(np.int64) * m
    threshold = np.where(leaf, np.iinfo(np.int32).max, forest.threshold.ravel())
    rows = np.arange(m)
    node = np.repeat(np.arange(trees) * nodes, m).reshape(trees, m)
    for _ in range(forest.max_depth):
        below = np.take(follow, node)
        below += np.take(columns, np.take(column, node) + rows) > np.take(threshold, node)
        if np.array_equal(below, node):
            break
        node = below
    return np.take(forest.value, node).mean(axis=0)
