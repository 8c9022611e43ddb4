"""Tree growing against a brute-force search, limits, held-out accuracy of every family, exact reloads."""

from __future__ import annotations

import numpy as np
import pytest

from txnscore.operators import classifiers
from txnscore.operators.classifiers import Classifier, Limits, auc, bin_features, fit_classifier, grow_tree
from txnscore.operators.training import FAMILIES, WEIGHTED, sample_settings


def data(n=600, seed=5):
    """Made-up rows: the label follows two of four features; some values are missing."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] - x[:, 1] + 0.2 * rng.normal(size=n) > 0.3).astype(int)
    x[rng.random(x.shape) < 0.02] = np.nan
    return x, y


def gini(y):
    return len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, size=(80, 3)).astype(float)
    y = ((x[:, 1] > 6) ^ (rng.random(80) < 0.2)).astype(float)
    bins, edges = bin_features(x)
    tree = grow_tree(bins, edges, y, np.ones(80), np.ones(80), Limits(depth=1), rng)
    left = {(f, t): x[:, f] <= t for f in range(3) for t in edges[f]}
    best = min(gini(y[side]) + gini(y[~side]) for side in left.values())
    chosen = x[:, tree.feature[0]] <= tree.threshold[0]
    assert gini(y[chosen]) + gini(y[~chosen]) == pytest.approx(best)
    assert tree.value[1:3] == pytest.approx([y[chosen].mean(), y[~chosen].mean()])
    assert tree.predict(x) == pytest.approx(np.where(chosen, y[chosen].mean(), y[~chosen].mean()))


def test_limits_hold():
    x, y = data()
    x = np.nan_to_num(x)
    bins, edges = bin_features(x)
    noise = np.random.default_rng(0).random(len(y))
    tree = grow_tree(bins, edges, noise, np.ones(len(y)), np.ones(len(y)),
                     Limits(min_split=40, min_leaf=7, leaves=13), np.random.default_rng(0))
    leaves = tree.left < 0
    assert leaves.sum() == 13
    assert tree.cover[leaves].min() >= 7 and tree.cover[~leaves].min() >= 40
    assert tree.cover[leaves].sum() == len(y)


@pytest.mark.parametrize("family", FAMILIES)
def test_families_learn_and_reload(family):
    x, y = data()
    held_x, held_y = data(seed=6)
    setting = sample_settings(family, 1)[0]
    model = fit_classifier(family, setting, list("abcd"), x, y, family in WEIGHTED)
    p = model.probability(held_x)
    assert auc(held_y, p) > 0.9 and p.min() >= 0 and p.max() <= 1
    assert (Classifier.from_json(model.to_json()).probability(held_x) == p).all()
    assert (fit_classifier(family, setting, list("abcd"), x, y, family in WEIGHTED).probability(held_x) == p).all()
    if model.trees:
        assert sum(v for _, v in model.importances()) == pytest.approx(1)


@pytest.mark.parametrize("family", FAMILIES)
def test_one_class_and_empty_columns(family):
    x = np.column_stack([np.full(20, np.nan), np.ones(20)])
    p = fit_classifier(family, sample_settings(family, 1)[0], ["a", "b"], x, np.zeros(20, dtype=int),
                       family in WEIGHTED).probability(x)
    assert np.isfinite(p).all() and p.max() < 0.5


def test_auc_counts_pairs():
    rng = np.random.default_rng(3)
    y, s = rng.integers(0, 2, 60), rng.integers(0, 8, 60).astype(float)
    a, b = s[y == 1][:, None], s[y == 0][None, :]
    assert auc(y, s) == pytest.approx(((a > b) + 0.5 * (a == b)).mean())
    assert auc(np.ones(4, dtype=int), np.arange(4.0)) is None


def test_columns_that_order_rows_alike_are_searched_once(monkeypatch):
    x, y = data()
    x = np.nan_to_num(x)
    x = np.column_stack([x, np.exp(x[:, 0])])
    widths, grow = [], classifiers.grow_tree
    monkeypatch.setattr(classifiers, "grow_tree", lambda bins, *rest: widths.append(bins.shape[1]) or grow(bins, *rest))
    fit_classifier("gradient_boosting", {"n_estimators": 3, "learning_rate": 0.1, "max_depth": 3}, list("abcde"), x, y, False)
    assert widths == [4, 4, 4]
