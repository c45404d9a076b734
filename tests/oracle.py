"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("city_dim", "location_list", "provider_responses", "weather_messages", "weather_staging", "hourly_weather")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    """Same multiset of rows, floats equal within tolerance."""
    columns = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    want = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (c, g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            else:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                    assert str(a)[:19] == str(b)[:19], (c, g, w)
                else:
                    assert a == b, (c, g, w)
