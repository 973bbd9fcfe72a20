"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = ["card_txns", "txn_messages", "offline_messages", "merchants", "borrowers",
          "feature_rows", "default_events", "score_log"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def assert_same(spark_df, sql: str, folder: str, keys: list[str] | None = None,
                rel: float = 1e-6, abs_tol: float = 1e-6) -> int:
    """Assert equal rows (as multisets, doubles within tolerance); return row count."""
    got = spark_df.toPandas()
    want = duck(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    cols = list(got.columns)
    sort_cols = keys or cols
    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False)]
        idx = [cols.index(k) for k in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x)
                                                 for x in (r[i] for i in idx)))
    g, w = rows(got), rows(want)
    bad = 0
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad += 1
                if bad <= 5:
                    print("MISMATCH", c, x, y, a[:3])
    assert bad == 0, f"{bad} mismatching values"
    return len(g)
