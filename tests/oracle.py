"""Compare a Spark result with an independently written DuckDB query."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from importlib import resources

import duckdb

from sunset.billing.community_policy import POLICY_TABLES
from sunset.billing.schema import TABLES


def billing_sql(name: str) -> str:
    return resources.files("sunset.billing").joinpath("sql", f"{name}.sql").read_text()


def duck(base: str):
    con = duckdb.connect()
    for t in dict.fromkeys((*TABLES, *POLICY_TABLES, "community_logical_unit")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool) or v is None or isinstance(v, (str, datetime)):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
