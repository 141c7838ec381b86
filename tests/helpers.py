"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ("landings", "sale_rows", "postal_rows", "facility_locations")


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _whole(v):
    """Whole floats (nullable integers after conversion) compare as integers."""
    if v != v:
        return None
    return int(v) if float(v).is_integer() and abs(v) < 2**53 else v


def normalise(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    """Rows in a fixed order with doubles rounded, for multiset comparison."""
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = pd.Series([_whole(v) for v in df[c].astype("float64").round(digits)], index=df.index, dtype=object)
        elif df[c].dtype.kind in "iu" or str(df[c].dtype) in ("Int64", "Int32"):
            df[c] = df[c].astype(object).where(df[c].notna(), None)
        else:
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df.sort_values(list(df.columns), na_position="last").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    pd.testing.assert_frame_equal(a.astype(str), b.astype(str))


def km(a, b) -> float:
    """Great-circle distance between two (latitude, longitude) pairs."""
    (la, lo), (lb, mo) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1)))
