"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("customer_feed", "order_feed", "order_item_feed", "product_feed", "inventory_feed",
          "feed_files")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, ignore=()):
    cols = [c for c in spark_df.columns if c not in ignore]
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
