"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "change_messages", "order_changes", "stock_changes", "quarantine_log",
    "slot_samples", "event_timings", "orders", "part", "events",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return ("v", v)
    if isinstance(v, (int, float)) or hasattr(v, "__float__"):
        return ("n", float(v))
    return ("v", str(v))


def _key(row):
    return tuple(
        (k, "" if x is None else (f"{x:.6e}" if k == "n" else str(x))) for k, x in row
    )


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets (numbers within ``rel``)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "n" and kb == "n":
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9):
                    return f"value differs: {ra} vs {rb}"
            elif (ka, va) != (kb, vb):
                return f"value differs: {ra} vs {rb}"
    return None
