"""Classifiers fitted by one task on a bounded table: trees, forests, boosted trees, logistic regression.

All trees grow level by level from histograms of binned features. A split maximises
``S^2 / W`` summed over its two sides, where S and W are sums of a target and a weight: with weighted
labels that is the Gini gain, with gradients and curvatures of the log loss it is the boosting gain.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np

BINS = 32
NODES_AT_ONCE = 256      # nodes whose histograms are in memory together


@dataclass
class Tree:
    left: np.ndarray         # child nodes, -1 at leaves
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray    # rows with feature <= threshold go left
    value: np.ndarray
    cover: np.ndarray        # training rows that reached the node
    gain: np.ndarray

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.cover[leaves] * self.value[leaves]) / self.cover[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        moving = np.arange(len(x))
        while len(moving):
            moving = moving[self.left[node[moving]] >= 0]
            at = node[moving]
            goes_left = x[moving, self.feature[at]] <= self.threshold[at]
            node[moving] = np.where(goes_left, self.left[at], self.right[at])
        return self.value[node]


@dataclass
class Limits:
    """What stops a tree from growing; ``features`` is the number tried at each node."""
    depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    leaves: int | None = None
    features: int | None = None
    smoothing: float = 0.0


def bin_features(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(bin of every value, thresholds of each feature): bin b holds values up to threshold b."""
    bins, edges = np.empty(x.shape, dtype=np.uint8, order="F"), []
    for f in range(x.shape[1]):
        distinct = np.unique(x[:, f])
        if len(distinct) > BINS:
            cuts = np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS, method="lower"))
        else:
            cuts = distinct[:-1] + np.diff(distinct) / 2
        bins[:, f] = np.searchsorted(cuts, x[:, f], side="left")
        edges.append(cuts)
    return bins, edges


def _best_splits(bins, part, node, nodes, sums, limits, rng):
    """(gain, feature, bin) of the best split of each of ``nodes`` nodes; gain -inf where none is allowed.

    ``part`` holds the rows of these nodes, ``node`` and ``sums`` the node and the summed values of each.
    """
    m = bins.shape[1]
    tried = np.tile(np.arange(m), (nodes, 1))
    if limits.features is not None and limits.features < m:
        tried = np.sort(rng.random((nodes, m)).argsort(axis=1)[:, :limits.features], axis=1)
    best_gain, best_feature, best_bin = np.full(nodes, -np.inf), np.zeros(nodes, dtype=int), np.zeros(nodes, dtype=int)
    # nodes with too few rows have no split; nor have nodes of one class, whose target is all 0 or all of the weight
    target, weight, rows = sums
    is_open = np.bincount(node, rows, nodes) >= max(limits.min_split, 2 * limits.min_leaf)
    if limits.smoothing == 0:
        is_open &= (np.bincount(node, target != 0, nodes) > 0) & (np.bincount(node, target != weight, nodes) > 0)
    left = np.flatnonzero(is_open)
    if not len(left):
        return best_gain, best_feature, best_bin
    if len(left) < nodes:
        kept = is_open[node]
        part, node, sums = part[kept], (np.cumsum(is_open) - 1)[node[kept]], [v[kept] for v in sums]
        tried = tried[left]
    if (sums[2] == 1).all():
        sums = [*sums[:2], None]      # counting is faster than adding ones
    sides = np.zeros((3, *tried.shape, BINS))
    first_cell = node * BINS
    for k in range(tried.shape[1]):  # one column at a time, so that its cells and histogram stay in the processor's cache
        column = bins[:, k].take(part) if tried.shape[1] == m else bins[part, tried[node, k]]
        cell = first_cell + column
        for side, v in zip(sides, sums):
            side[:, k] = np.bincount(cell, v, len(left) * BINS).reshape(-1, BINS)
    target, weight, rows = sides.cumsum(axis=3)
    all_target, all_weight, all_rows = (v[:, :, -1:] for v in (target, weight, rows))
    allowed = (rows >= limits.min_leaf) & (all_rows - rows >= limits.min_leaf) & (all_rows >= limits.min_split)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (target ** 2 / (weight + limits.smoothing)
                + (all_target - target) ** 2 / (all_weight - weight + limits.smoothing)
                - all_target ** 2 / (all_weight + limits.smoothing))
    gain = np.where(allowed & np.isfinite(gain), gain, -np.inf).reshape(len(left), -1)
    best, every = gain.argmax(axis=1), np.arange(len(left))
    best_gain[left], best_feature[left], best_bin[left] = gain[every, best], tried[every, best // BINS], best % BINS
    return best_gain, best_feature, best_bin


def grow_tree(bins: np.ndarray, edges: list[np.ndarray], target: np.ndarray, weight: np.ndarray,
              rows: np.ndarray, limits: Limits, rng: np.random.Generator) -> Tree:
    """One tree. ``rows`` counts how often each row was drawn; ``target`` and ``weight`` already include it.
    Where a level has more splits than the leaf limit leaves room for, those with the highest gain win."""
    left, right, feature, threshold, gains = [-1], [-1], [0], [0.0], [0.0]
    value, cover = [target.sum() / (weight.sum() + limits.smoothing)], [rows.sum()]
    row = np.flatnonzero(rows)
    slot, ids = np.zeros(len(row), dtype=np.int64), np.array([0])
    depth, leaves = 0, 1
    while len(ids) and (limits.depth is None or depth < limits.depth):
        by_slot = np.argsort(slot, kind="stable")
        row, slot = row[by_slot], slot[by_slot]
        found = []
        for first in range(0, len(ids), NODES_AT_ONCE):
            count = min(NODES_AT_ONCE, len(ids) - first)
            a, b = np.searchsorted(slot, [first, first + count])
            part = row[a:b]
            found.append(_best_splits(bins, part, slot[a:b] - first, count,
                                      (target[part], weight[part], rows[part]), limits, rng))
        gain, best_feature, best_bin = (np.concatenate(v) for v in zip(*found))
        split = np.flatnonzero(gain > 1e-9)
        if limits.leaves is not None:
            split = np.sort(split[np.argsort(-gain[split], kind="stable")][:limits.leaves - leaves])
        leaves += len(split)
        position = np.full(len(ids), -1)
        position[split] = np.arange(len(split))
        kept = position[slot] >= 0
        row, slot = row[kept], slot[kept]
        goes_right = bins[row, best_feature[slot]] > best_bin[slot]
        slot = 2 * position[slot] + goes_right
        children = len(left) + np.arange(2 * len(split))
        for k, s in enumerate(split):
            i = ids[s]
            left[i], right[i] = int(children[2 * k]), int(children[2 * k + 1])
            feature[i], threshold[i] = int(best_feature[s]), float(edges[best_feature[s]][best_bin[s]])
            gains[i] = float(gain[s])
        t, w, c = (np.bincount(slot, v[row], len(children)) for v in (target, weight, rows))
        value.extend(t / (w + limits.smoothing))
        cover.extend(c)
        for column, empty in ((left, -1), (right, -1), (feature, 0), (threshold, 0.0), (gains, 0.0)):
            column.extend([empty] * len(children))
        ids, depth = children, depth + 1
    return Tree(*(np.array(v) for v in (left, right, feature, threshold, value, cover, gains)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


@dataclass
class Classifier:
    """A fitted model. Trees are averaged, or summed as log-odds when ``boosted``; without trees the log-odds
    are linear in the features. Missing values take the training medians in ``fill``."""
    features: list[str]
    fill: np.ndarray
    trees: list[Tree]
    boosted: bool
    intercept: float
    coefficients: np.ndarray

    def filled(self, x: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(x), self.fill, x)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Class-1 probability of rows of raw features."""
        x = self.filled(x)
        if not self.trees:
            return _sigmoid(self.intercept + x @ self.coefficients)
        return self.from_total(sum(tree.predict(x) for tree in self.trees))

    def from_total(self, total: np.ndarray) -> np.ndarray:
        """Class-1 probability from the sum of all trees' values."""
        return _sigmoid(self.intercept + total) if self.boosted else total / len(self.trees)

    def importances(self) -> list[tuple[str, float]]:
        """Share of each feature in the gain of all splits; none for a linear model."""
        if not self.trees:
            return []
        gain = sum(np.bincount(t.feature, t.gain, len(self.features)) for t in self.trees)
        share = gain / gain.sum() if gain.sum() > 0 else np.full(len(gain), 1 / len(gain))
        return [(f, float(v)) for f, v in zip(self.features, share)]

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @staticmethod
    def from_json(text: str) -> Classifier:
        d = json.loads(text)
        trees = [Tree(**{k: np.array(v) for k, v in t.items()}) for t in d.pop("trees")]
        return Classifier(**(d | {"trees": trees, "fill": np.array(d["fill"]),
                                  "coefficients": np.array(d["coefficients"])}))


def fit_logistic(x, y, weight, strength: float, penalty: str, max_iter: int = 1000, tol: float = 1e-6):
    """(intercept, coefficients) by accelerated proximal gradient steps on standardised features."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 0, scale, 1.0)
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    weight, penalised = weight / weight.sum(), np.arange(z.shape[1]) > 0
    ridge = strength * penalised if penalty == "l2" else 0.0
    lasso = strength * penalised if penalty == "l1" else 0.0
    step = 1.0 / (np.linalg.eigvalsh((z * weight[:, None]).T @ z)[-1] / 4 + np.max(ridge))
    b = ahead = np.zeros(z.shape[1])
    momentum = 1.0
    for _ in range(max_iter):
        moved = ahead - step * (z.T @ (weight * (_sigmoid(z @ ahead) - y)) + ridge * ahead)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * lasso, 0.0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - b)
        change, b, momentum = np.abs(new - b).max(), new, following
        if change < tol:
            break
    return float(b[0] - b[1:] @ (mean / scale)), b[1:] / scale


def fit_boosted(x, y, weight, trees: int, rate: float, limits: Limits, row_share: float, column_share: float, rng):
    """(intercept, trees) by Newton steps on the log loss; rows and columns are drawn anew for each tree."""
    bins, edges = bin_features(x)
    n, m = x.shape
    first_alike = np.array([next(g for g in range(f + 1) if (bins[:, g] == bins[:, f]).all()) for f in range(m)])
    prior = np.clip(np.average(y, weights=weight), 1e-6, 1 - 1e-6)
    intercept = float(np.log(prior / (1 - prior)))
    score, grown = np.full(n, intercept), []
    for _ in range(trees):
        p = _sigmoid(score)
        drawn = (rng.random(n) < row_share).astype(float) if row_share < 1 else np.ones(n)
        columns = np.sort(rng.permutation(m)[:max(1, round(column_share * m))])
        # columns with the same bins, like a value and its logarithm, tie at every split and the first wins
        columns = columns[np.sort(np.unique(first_alike[columns], return_index=True)[1])]
        tree = grow_tree(bins[:, columns], [edges[c] for c in columns], drawn * weight * (y - p),
                         drawn * weight * p * (1 - p), drawn, limits, rng)
        tree.feature, tree.value = columns[tree.feature], rate * tree.value
        score = score + tree.predict(x)
        grown.append(tree)
    return intercept, grown


def fit_forest(x, y, weight, trees: int, limits: Limits, rng) -> list[Tree]:
    """Trees on bootstrap samples; a single tree takes every row once."""
    bins, edges = bin_features(x)
    n, grown = len(x), []
    for _ in range(trees):
        drawn = np.ones(n) if trees == 1 else np.bincount(rng.integers(0, n, n), minlength=n).astype(float)
        grown.append(grow_tree(bins, edges, drawn * weight * y, drawn * weight, drawn, limits, rng))
    return grown


def fit_classifier(family: str, setting: dict, features: list[str], x: np.ndarray, y: np.ndarray,
                   balanced: bool, seed: int = 42) -> Classifier:
    """Fit one family with one setting of its grid. A feature without any value counts as 0 throughout;
    ``balanced`` gives both classes the same total weight."""
    known = ~np.isnan(x)
    fill = np.array([np.median(x[known[:, f], f]) if known[:, f].any() else 0.0 for f in range(x.shape[1])])
    x = np.where(known, x, fill)
    rows_of = np.bincount(y, minlength=2)
    weight = len(y) / (np.count_nonzero(rows_of) * rows_of[y]) if balanced else np.ones(len(y))
    rng = np.random.default_rng(seed)
    intercept, coefficients, trees, boosted = 0.0, np.zeros(0), [], False
    if family == "logistic_regression":
        intercept, coefficients = fit_logistic(x, y, weight, 1.0 / (setting["C"] * len(y)), setting["penalty"])
    elif family in ("decision_tree", "random_forest"):
        limits = Limits(setting["max_depth"], setting["min_samples_split"], setting["min_samples_leaf"],
                        features=round(x.shape[1] ** 0.5) if family == "random_forest" else None)
        trees = fit_forest(x, y, weight, setting.get("n_estimators", 1), limits, rng)
    else:
        limits = Limits(setting["max_depth"], leaves=setting.get("num_leaves"), smoothing=1.0)
        boosted = True
        intercept, trees = fit_boosted(x, y, weight, setting["n_estimators"], setting["learning_rate"], limits,
                                       setting.get("subsample", 1.0), setting.get("colsample_bytree", 1.0), rng)
    return Classifier(list(features), fill, trees, boosted, intercept, coefficients)


def auc(y: np.ndarray, score: np.ndarray) -> float | None:
    """Area under the ROC curve, ties counting half; none without both classes."""
    _, place, count = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[place]
    positive = int(y.sum())
    negative = len(y) - positive
    if not positive or not negative:
        return None
    return float((rank[y == 1].sum() - positive * (positive + 1) / 2) / (positive * negative))
