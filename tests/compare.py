"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(map(_norm, value))
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def differences(spark_rows, sql_rows, ordered: bool = False, limit: int = 5) -> str:
    """An empty string when equal, else a short description of what differs."""
    left, right = normalize(spark_rows), normalize(sql_rows)
    if ordered:
        if left == right:
            return ""
        for i, (a, b) in enumerate(zip(left, right)):
            if a != b:
                return f"row {i}: spark {a} != sql {b}"
        return f"lengths {len(left)} != {len(right)}"
    lc, rc = Counter(left), Counter(right)
    if lc == rc:
        return ""
    only_spark = list((lc - rc).elements())[:limit]
    only_sql = list((rc - lc).elements())[:limit]
    return f"spark {len(left)} rows, sql {len(right)} rows; only spark: {only_spark}; only sql: {only_sql}"
