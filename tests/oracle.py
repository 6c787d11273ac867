"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = (
    "listen_events", "track_audio", "artist_catalog", "ingest_runs", "recent_payloads",
    "catalog_payloads", "playback_snapshots", "history_files", "cluster_runs", "metric_runs",
    "forecast_runs", "poll_cursors",
)


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm_value(r[c]) for c in cols) for r in rows]


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Returns a list of differences (empty when the results agree)."""
    cols, srows = spark_rows(spark_df)
    cur = con.execute(sql)
    dcols = [d[0] for d in cur.description]
    problems = []
    if dcols != cols:
        problems.append(f"columns differ: spark {cols} vs sql {dcols}")
        return problems
    drows = [tuple(_norm_value(v) for v in r) for r in cur.fetchall()]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n spark {a}\n sql   {b}")
            if len(problems) > 5:
                break
    return problems
