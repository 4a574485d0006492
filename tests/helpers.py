"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def as_multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("part_sales", "sales_landing", "student_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [tuple(norm(v) for v in r) for r in res.fetchall()]
