"""Comparing Spark results with reference results as normalised row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tillroll.schemas import RAW_TABLES


class Approx(float):
    """A double compared with a relative tolerance; hashing and ordering ignore it."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return "~"


def normalise(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return Approx(value)
    if isinstance(value, bool) or value is None or isinstance(value, (int, str)):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return str(value)


def rows(values) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in values), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows(df.collect())


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    missing = [r for r in expected if r not in actual][:limit]
    extra = [r for r in actual if r not in expected][:limit]
    return f"missing {missing}\nextra {extra}"
