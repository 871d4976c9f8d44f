"""Helpers that compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ("progress_lines", "roster_lines", "uploads", "grading_policies", "zone_offsets")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _sort_value(v):
    if v is None:
        return 0
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), _sort_value(v)) for v in row)


def normalize_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalize_rows(rel.fetchall())


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_left}; only duckdb: {only_right}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Equal multisets of normalized rows, floats compared within a tolerance.

    Rows are sorted on floats rounded to six places, then paired up, so sums
    taken in another order still meet their partner.
    """
    if left == right:
        return True
    return len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))
