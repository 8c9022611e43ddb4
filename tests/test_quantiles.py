"""Exact quantiles and bucketed running sums against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscore.functions.quantiles import exact_quantiles
from txnscore.functions.ranking import row_rank, sums_below, hash_bucket


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    n = 3000
    groups = rng.integers(0, 3, n)
    # mixed signs, ties, zeros, a NaN and nulls
    vals = np.round(rng.standard_t(2, n) * 100, 1)
    vals[:50] = 0.0
    vals[50:200] = 7.5
    rows = [(int(g), float(v)) for g, v in zip(groups, vals)]
    rows += [(0, None), (1, float("nan")), (5, 42.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.01, 0.2, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(3):
        x = vals[groups == g]
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(x, p * 100)), rel=1e-12, abs=1e-9)
    assert got[(5, 0.5)] == 42.0


def test_sums_below_and_row_rank(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=500)
    df = spark.createDataFrame([(1, float(v), 1) for v in vals], "g int, s double, c int")
    out = {r.s: r.c_below for r in sums_below(df, ["g"], "s", ["c"]).collect()}
    order = np.sort(vals)
    for i, v in enumerate(order):
        assert out[float(v)] == i
    h = df.withColumn("h", F.xxhash64(F.lit(3), "s"))
    ranks = row_rank(h, ["g"], ["h", "s"], hash_bucket("h")).select("_rank", "h").collect()
    assert sorted(r._rank for r in ranks) == list(range(500))
    by_rank = [r.h for r in sorted(ranks, key=lambda r: r._rank)]
    assert by_rank == sorted(by_rank)
