"""Comparison helpers for tests: Spark results against DuckDB or literal rows."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over every ``<name>.parquet`` table of ``root`` as views."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, float):
        return decimal.Decimal(repr(value)).quantize(decimal.Decimal("0.01"))
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
