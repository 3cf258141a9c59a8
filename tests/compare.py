"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2", "contact_records", "file_arrivals", "landed_lines"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def spark_rows(df, columns):
    return rows_of(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def assert_same(df, source_dir: str, sql: str):
    columns, expected = duck_rows(source_dir, sql)
    got = spark_rows(df, columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"rows differ; expected-only {missing}; got-only {extra}")
