"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("activity_lines", "report_lines", "tax_lines", "landed_files", "portal_pages")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value.time() == dt.time(0):
            # DuckDB hands DATE columns to pandas as midnight timestamps.
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return float(value)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v))
                          and v is not pd.NaT else None for v in rec))
    return rows


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    records = [tuple(r) for r in sdf.collect()]
    return sdf.columns, records


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the DuckDB result as a bag (or in order)."""
    columns, records = spark_rows(spark_df)
    expected_df = duckdb_result(sql, tables_dir)
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    got = [tuple(_norm(v) for v in rec) for rec in records]
    want = _rows(expected_df, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (g, w)
    return len(got)
