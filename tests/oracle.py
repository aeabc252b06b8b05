"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["play_log", "listener_profiles", "saved_assignments", "accounts", "saved_actions",
          "search_requests", "embeddings", "recent_plays", "raw_log_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _scalar(digits: int):
    def conv(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None
        if isinstance(v, (float, np.floating)):
            return float(round(float(v), digits))
        if isinstance(v, (np.integer,)):
            return int(v)
        if isinstance(v, dict):
            return tuple(sorted((conv(k), conv(x)) for k, x in v.items()))
        if isinstance(v, (list, tuple, np.ndarray)):
            if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2:
                return tuple(sorted((conv(k), conv(x)) for k, x in v))
            return tuple(conv(x) for x in v)
        return v
    return conv


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.infer_dtype(s, skipna=True) == "date":
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            out[c] = out[c].astype("object")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits).astype("object").where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("object")
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("object").map(lambda v: None if pd.isna(v) else int(v))
        else:
            out[c] = s.astype("object").where(s.notna(), None)
            out[c] = out[c].map(_scalar(digits))
    out = out.map(lambda v: None if (isinstance(v, float) and np.isnan(v)) else v)
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = _normalise(got, digits)
    w = _normalise(want, digits)
    key = lambda df: df.astype(str).agg("\x1f".join, axis=1)
    gs = sorted(key(g).tolist()) if len(g) else []
    ws = sorted(key(w).tolist()) if len(w) else []
    if gs != ws:
        diff = [(a, b) for a, b in zip(gs, ws) if a != b][:5]
        return False, f"values differ, e.g. {diff}"
    return True, ""


def check(spark_df, sql: str, tables_dir: str, digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duck(tables_dir).sql(sql).df()
    ok, why = frames_equal(got, want, digits)
    assert ok, why
