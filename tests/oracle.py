"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].astype(object).itertuples(index=False)]


def _sort_key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, bool) else int(v))) for v in row)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def mismatches(got: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
               rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results, compared as sets of rows ordered by ``key`` (or all columns)."""
    columns = list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    if missing:
        return [f"columns missing from expected: {missing}"]
    order = key or columns
    idx = [columns.index(c) for c in order]
    g = sorted(_rows(got, columns), key=lambda r: _sort_key([r[i] for i in idx]))
    e = sorted(_rows(expected, columns), key=lambda r: _sort_key([r[i] for i in idx]))
    out = []
    if len(g) != len(e):
        out.append(f"row count {len(g)} != expected {len(e)}")
        gk = {tuple(r[i] for i in idx) for r in g}
        ek = {tuple(r[i] for i in idx) for r in e}
        out.append(f"only got: {sorted(gk - ek, key=str)[:limit]}; only expected: {sorted(ek - gk, key=str)[:limit]}")
        return out
    for rg, re_ in zip(g, e):
        for c, a, b in zip(columns, rg, re_):
            if not _same(a, b, rel, abs_):
                out.append(f"{c}: got {a!r} expected {b!r} at key {[rg[i] for i in idx]}")
                break
        if len(out) >= limit:
            break
    return out
