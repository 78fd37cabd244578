"""Comparing Spark results with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("series_catalog", "entities", "ratings", "observations", "quotes",
               "ingestion_runs", "regime_models", "predictions")


def duckdb_rows(sql: str, root: str, extra: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return [_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v)]
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, float) else (1, f"{x:.6g}")
                 for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Order-insensitive comparison of two frames with the same columns."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(([_norm(v) for v in r] for r in actual.itertuples(index=False)), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected.itertuples(index=False)), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, list) and isinstance(y, list):
                assert len(x) == len(y), (col, ra, re_)
                for xi, yi in zip(x, y):
                    if isinstance(xi, float) and isinstance(yi, float):
                        assert math.isclose(xi, yi, rel_tol=rel, abs_tol=abs_tol), (col, ra, re_)
                    else:
                        assert xi == yi, (col, ra, re_)
            elif isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (col, ra, re_)
            elif isinstance(x, datetime.date) and isinstance(y, datetime.date) and type(x) is not type(y):
                assert str(x)[:10] == str(y)[:10], (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
