"""Compare a Spark result with the same question asked in SQL of DuckDB over the landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize() if v != 0 else decimal.Decimal(0), "f")
    if isinstance(v, float):
        return format(round(v, 6), "f")
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(df, con, sql: str, ordered: bool = False) -> str:
    """Empty when the Spark DataFrame and the SQL give the same rows (and columns), else a report."""
    cols, want = rows_of_sql(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = rows_of_spark(df)
    if ordered:
        if got == want:
            return ""
    elif Counter(got) == Counter(want):
        return ""
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    return (f"{len(got)} rows vs {len(want)}; missing {list(missing.elements())[:5]} "
            f"extra {list(extra.elements())[:5]}" + (" (order)" if ordered and not missing and not extra else ""))
