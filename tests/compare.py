"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from storeledger.sources.raw import RAW_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else ("nan",)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both are the same multiset of rows, else a short report."""
    a = normalized_rows(spark_rows)
    b = normalized_rows(duck_rows)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (
        f"spark rows {len(a)}, oracle rows {len(b)}\n"
        f"only in spark: {only_a}\nonly in oracle: {only_b}"
    )
