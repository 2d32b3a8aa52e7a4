"""Compare a Spark job's result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ledger_entries", "film_details", "plot_keywords", "title_pages", "poster_files", "cast_awards",
    "cast_experience", "ticket_prices", "exchange_rates",
]


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001`` ...) or ``odd`` under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duckdb_result(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return float(f"{f:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def normalized_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, sql: str, root: str, digits: int = 9) -> None:
    got_rows = [tuple(r) for r in sdf.collect()]
    want_cols, want_rows = duckdb_result(sql, root)
    assert list(sdf.columns) == want_cols, (list(sdf.columns), want_cols)
    g = normalized_rows(got_rows, digits)
    w = normalized_rows(want_rows, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
