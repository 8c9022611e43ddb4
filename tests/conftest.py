"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from txnscore.session import build_session

RAW_TABLES = ["transactions", "api_requests", "risk_scores", "feature_attributions",
              "experiment_runs", "loans", "roi_scenarios"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("txnscore-tests", master="local[4]", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="txnscore-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _holds_dates(col) -> bool:
    import datetime as dt
    sample = col.dropna().head(5)
    return len(sample) > 0 and all(isinstance(v, (dt.date, dt.datetime)) for v in sample)


def assert_same_rows(spark_df, duck_df, rtol: float = 1e-9, atol: float = 1e-9):
    """Order-insensitive equality of a Spark result and a pandas/DuckDB result; numbers
    are compared with a tolerance, everything else exactly."""
    import numpy as np
    import pandas as pd
    a = spark_df.toPandas()
    cols = list(a.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    b = duck_df[cols]
    num = [c for c in cols if a[c].dtype.kind in "fiub" and b[c].dtype.kind in "fiub"]

    def prep(df):
        df = df.copy()
        for c in cols:
            if c in num:
                df[c] = df[c].astype("float64")
            elif df[c].dtype.kind == "M" or _holds_dates(df[c]):
                t = pd.to_datetime(df[c])
                if getattr(t.dt, "tz", None) is not None:
                    t = t.dt.tz_localize(None)
                df[c] = t
            if c not in num:
                df[c] = df[c].astype(object).where(df[c].notna(), None)
        key = pd.DataFrame({c: (df[c].round(4).astype(str) if c in num else df[c].astype(str)) for c in cols})
        order = key.sort_values(cols).index
        return df.loc[order].reset_index(drop=True)

    na, nb = prep(a), prep(b)
    assert len(na) == len(nb), (len(na), len(nb))
    bad = np.zeros(len(na), dtype=bool)
    for c in cols:
        if c in num:
            x, y = na[c].to_numpy(), nb[c].to_numpy()
            same = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
        else:
            same = (na[c].astype(str) == nb[c].astype(str)).to_numpy()
        bad |= ~same
    assert not bad.any(), pd.concat([na[bad].head(5), nb[bad].head(5)]).to_string()
