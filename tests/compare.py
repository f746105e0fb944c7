"""Compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ledger_txn", "ledger_consumers", "txn_categories", "market_quotes",
          "spending_events", "risk_scores"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-6, abs_=1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (x, y) in enumerate(zip(got[c], expected[c])):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
            else:
                ok = str(x) == str(y) if not hasattr(x, "isoformat") else (
                    pd.Timestamp(x) == pd.Timestamp(y))
            if not ok:
                bad.append((c, i, x, y))
    assert not bad, bad[:10]
