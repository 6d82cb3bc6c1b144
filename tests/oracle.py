"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    return duck(base_dir).execute(sql).fetchdf()


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT or (not isinstance(a, (list, tuple)) and pd.isna(a))
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or (not isinstance(b, (list, tuple)) and pd.isna(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None, rel=1e-9, abs_=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    order = keys or cols
    g = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    w = want.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(g)):
        for c in cols:
            if not _same(g.at[i, c], w.at[i, c], rel, abs_):
                bad.append((i, c, g.at[i, c], w.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, bad


def match_oracle(df, base_dir: str, sql: str, keys: list[str] | None, rel=1e-9, abs_=1e-9):
    got = df.toPandas()
    want = run_sql(base_dir, sql)
    assert_frames_match(got, want, keys, rel, abs_)
