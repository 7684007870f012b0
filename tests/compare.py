"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

ALL_TABLES = ("ledger_a", "ledger_b", "ledger_c", "customer_accounts", "model_predictions",
              "model_probabilities", "candidate_scores")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, base_dir: str, tables=ALL_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 if not isinstance(v, tuple) else (False, "t", str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Multiset equality of rows, numbers compared with a small tolerance."""
    cols = list(spark_df.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    got = spark_df.toPandas()
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, (i, c, va, vb)
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), (i, c, ra, rb)
            else:
                if hasattr(vb, "__float__") and not isinstance(vb, (bool, int)) and va is not None:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), (i, c, ra, rb)
                else:
                    assert va == vb, (i, c, ra, rb)
