"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["survey_people", "state_wages", "listings", "firm_panel"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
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


def _sort_key(v):
    if hasattr(v, "__len__") and not isinstance(v, str):
        return (2, str(list(v)))
    v = _norm(v)
    if v is None:
        return (0, "")
    if isinstance(v, str):
        return (1, v)
    return (1, v)


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def compare(spark_df, sql: str, folder: str, key: list[str] | None = None, tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    exp = duck(folder).execute(sql).df()
    problems = []
    if list(got.columns) != list(exp.columns):
        missing = [c for c in got.columns if c not in exp.columns]
        if missing or set(got.columns) != set(exp.columns):
            return [f"columns differ: spark={list(got.columns)} sql={list(exp.columns)}"]
        exp = exp[list(got.columns)]
    if len(got) != len(exp):
        problems.append(f"row count spark={len(got)} sql={len(exp)}")
        return problems
    cols = key or list(got.columns)
    def _sorted(df):
        tmp = df.copy()
        sort_cols = []
        for c in cols:
            tmp[f"__{c}"] = tmp[c].map(_sort_key)
            sort_cols.append(f"__{c}")
        tmp = tmp.sort_values(sort_cols, kind="mergesort").drop(columns=sort_cols).reset_index(drop=True)
        return tmp
    g, e = _sorted(got), _sorted(exp)
    for i in range(len(g)):
        for c in g.columns:
            if not _same(g.at[i, c], e.at[i, c], tol):
                problems.append(f"row {i} col {c}: spark={g.at[i, c]!r} sql={e.at[i, c]!r}")
                if len(problems) > 10:
                    return problems
    return problems
