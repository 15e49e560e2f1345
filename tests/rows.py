"""Rows as comparable values, and rows of reference SQL."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 9))
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if value is None:
        return ("n",)
    return ("v", value)


def normalized_rows(rows) -> list:
    """Rows as sortable, comparable tuples (bytes, floats, timestamps, structs normalized)."""
    out = []
    for row in rows:
        values = row.asDict(recursive=True).values() if hasattr(row, "asDict") else row
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{table}\" AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()
