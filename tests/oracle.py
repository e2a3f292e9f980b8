"""Run the portable SQL statements of the jobs on DuckDB over the Parquet tables of a folder, and compare results."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=columns, dtype=object)


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df, columns) -> list[tuple]:
    """Rows of a Spark or pandas frame, normalised and sorted (Spark rows keep their Python types)."""
    if isinstance(df, pd.DataFrame):
        raw = df[list(columns)].itertuples(index=False)
    else:
        raw = (tuple(r) for r in df.select(*columns).collect())
    return sorted((tuple(_norm(v) for v in r) for r in raw), key=_key)


def assert_same_rows(spark_df, expected, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of a Spark result with a Spark or pandas frame; floats within tolerance."""
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a = rows_of(spark_df, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert str(x) == str(y), (ra, rb)
