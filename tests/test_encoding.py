"""Imputation and encodings against brute-force versions on small built tables."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from txnscore.plans import encoding as plans


def brute_knn(rows, cols, k=5):
    keys = [r[0] for r in rows]
    x = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows], dtype=float)
    p = x.shape[1]
    means = np.nanmean(np.where(np.isnan(x), np.nan, x), axis=0)
    out = {}
    for i, key in enumerate(keys):
        filled = x[i].copy()
        for c in np.where(np.isnan(x[i]))[0]:
            cands = []
            for j, other in enumerate(keys):
                if j == i or np.isnan(x[j, c]):
                    continue
                shared = ~np.isnan(x[i]) & ~np.isnan(x[j])
                s = shared.sum()
                if s == 0:
                    continue
                d = math.sqrt(p / s * np.sum((x[i, shared] - x[j, shared]) ** 2))
                cands.append((d, other, x[j, c]))
            cands.sort(key=lambda t: (t[0], t[1]))
            filled[c] = np.mean([t[2] for t in cands[:k]]) if cands else means[c]
        out[key] = filled
    return out


def test_preprocessing_is_fitted_on_the_given_customers(spark, small_dir):
    ids = spark.read.parquet(f"{small_dir}/transactions.parquet").select("customer_id").distinct()
    fit = ids.where("xxhash64(customer_id) % 2 = 0")
    out = plans.preprocess_features(spark, small_dir, fit).join(fit, "customer_id", "left_semi").toPandas()
    assert len(out) > 5 and not out.isna().any().any()
    assert out["Recency"].mean() == pytest.approx(0, abs=1e-9) and out["Recency"].std(ddof=0) == pytest.approx(1)


def brute_woe(values, labels, max_bins=20):
    vals = np.array(values, dtype=float)
    y = np.array(labels)
    nn = ~np.isnan(vals)
    for b in range(max_bins, 0, -1):
        edges = sorted(set(float(np.percentile(vals[nn], 100 * j / b)) for j in range(1, b)))
        bins = np.array([sum(e < v for e in edges) if not np.isnan(v) else -1 for v in vals])
        present = sorted(set(bins[nn]))
        rates = [y[bins == k].mean() for k in present]
        diffs = np.diff(rates)
        if np.all(diffs >= 0) or np.all(diffs <= 0):
            break
    table = {}
    for k in sorted(set(bins)):
        e, n = float((y[bins == k] == 1).sum()), float((y[bins == k] == 0).sum())
        if e == 0 or n == 0:
            e, n = e + 0.5, n + 0.5
        table[k] = [e, n]
    te, tn = sum(v[0] for v in table.values()), sum(v[1] for v in table.values())
    return b, {k: (e, n, math.log((e / te) / (n / tn))) for k, (e, n) in table.items()}
