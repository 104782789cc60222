"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from pricecast.sources.tables import TABLE_NAMES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm_value(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm_value(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def _frame(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _date_like(v):
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return _date_like(a) == _date_like(b)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(_date_like(v))) for v in row)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, keys: list[str],
            columns: list[str] | None = None, rel: float = 1e-7, abs_: float = 1e-7) -> None:
    """Assert equal row sets: same count, same keys, values within tolerance."""
    columns = columns or spark_df.columns
    got = spark_df.select(*columns).toPandas()
    want = con.sql(sql).to_arrow_table().to_pandas()
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"oracle lacks columns {missing}"
    g = sorted(_frame(got, columns), key=lambda r: _sort_key([r[columns.index(k)] for k in keys]))
    w = sorted(_frame(want, columns), key=lambda r: _sort_key([r[columns.index(k)] for k in keys]))
    assert len(g) == len(w), f"row count {len(g)} != oracle {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != oracle {y!r}; spark row {a}, oracle row {b}"
