"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from gridsleuth.session import local_session
from gridsleuth.sources.tables import ALL_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="gridsleuth-test-")
    s = local_session("gridsleuth-tests", cores=4, shuffle_partitions=4, checkpoint_dir=ck)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _is_null(v) -> bool:
    if isinstance(v, (list, tuple, np.ndarray)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def normalize(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(np.round(np.asarray(v, float), 9).tolist())
                                if isinstance(v, (list, np.ndarray)) else v)
    return out.sort_values(key, kind="mergesort").reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol=1e-9, atol=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = normalize(got, key), normalize(want, key)
    for c in g.columns:
        gc, wc = g[c], w[c]
        if pd.api.types.is_numeric_dtype(gc) and pd.api.types.is_numeric_dtype(wc):
            ga, wa = gc.to_numpy(float), wc.to_numpy(float)
            both_nan = np.isnan(ga) & np.isnan(wa)
            ok = both_nan | np.isclose(ga, wa, rtol=rtol, atol=atol)
            assert ok.all(), (c, g[~ok].head(), w[~ok].head())
        else:
            gl = [None if _is_null(v) else v for v in gc]
            wl = [None if _is_null(v) else v for v in wc]
            bad = [i for i, (a, b) in enumerate(zip(gl, wl)) if a != b]
            assert not bad, (c, [(gl[i], wl[i]) for i in bad[:5]])


def rows_frame(rows, columns) -> pd.DataFrame:
    """Rows as a DataFrame of Python values (datetimes beyond pandas' range survive)."""
    out = pd.DataFrame([tuple(r) for r in rows], columns=columns)
    for c in out.columns:
        if out[c].dtype == object:
            vals = [v for v in out[c] if v is not None]
            if vals and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
                out[c] = out[c].astype(float)
    return out


def spark_vs_sql(spark, data_dir: str, df, sql: str, key: list[str], **tol):
    got = rows_frame(df.collect(), df.columns)
    cur = duck(data_dir).execute(sql)
    want = rows_frame(cur.fetchall(), [d[0] for d in cur.description])
    assert_frames_match(got, want, key, **tol)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
