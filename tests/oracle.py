"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "policy_src",
    "policy_tgt",
    "claim_src",
    "claim_tgt",
    "record_checks",
    "column_renames",
    "pair_spec",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    """A value in a form both engines agree on."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return tuple(norm(x) for x in v)
    return v


def rows_key(row) -> tuple:
    return tuple(norm(v) for v in row)


def sort_key(row) -> str:
    return repr(row)


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    """Multiset equality of the Spark result and the DuckDB result, column by column in the
    given order; returns the number of rows. Row order is checked by separate tests."""
    s_rows = [rows_key(r) for r in spark_df.collect()]
    cols, d_raw = duckdb_rows(sql, folder)
    d_rows = [rows_key(r) for r in d_raw]
    assert len(spark_df.columns) == len(cols), (spark_df.columns, cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted, d_sorted = sorted(s_rows, key=sort_key), sorted(d_rows, key=sort_key)
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
    return len(s_rows)
