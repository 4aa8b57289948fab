"""Comparison helpers: DuckDB over the raw tables and tolerant frame equality."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["telemetry", "satellite", "weather_payloads", "facilities", "elevation_cache", "products", "respiration",
          "movements", "lot_events", "batches", "ledger_state", "door_openings"]


def duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def assert_frames_equal(a: pd.DataFrame, b: pd.DataFrame, key=None, tol=1e-6):
    a, b = a.copy(), b.copy()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    cols = list(a.columns)
    for df in (a, b):
        for c in cols:
            if str(df[c].dtype).startswith("datetime"):
                df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    floats = [c for c in cols if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    for df in (a, b):
        for c in floats:
            df[c] = df[c].astype(float).round(6)
    order = key or ([c for c in cols if c not in floats] + floats)
    a = a.sort_values(order, na_position="first").reset_index(drop=True)
    b = b.sort_values(order, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for c in cols:
        if c in floats:
            x, y = a[c].to_numpy(float), b[c].to_numpy(float)
            ok = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=tol, atol=tol)
            assert ok.all(), (c, a[~ok].head(), b[~ok].head())
        else:
            x, y = a[c].astype(str), b[c].astype(str)
            assert (x == y).all(), (c, a[x != y].head(), b[x != y].head())
