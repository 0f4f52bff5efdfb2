"""Compare a job's rows with a DuckDB statement over the same Parquet tables.

Both sides are compared as multisets of rows with doubles rounded, so row
order and partitioning do not matter.
"""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import DataFrame

from checkup_analytics.sources.tables import DICTIONARY_TABLES, FACT_TABLES


def duckdb_rows(sql: str, data_dir: str, tables=FACT_TABLES + DICTIONARY_TABLES) -> tuple[list[str], list[tuple]]:
    """Run a statement with each table registered as a view; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, bool):
        return int(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df: DataFrame, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when the job and the statement agree, else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = multiset(s_rows), multiset(d_rows)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (
        f"rows differ: spark {sum(a.values())}, duckdb {sum(b.values())}; "
        f"only spark {list(only_a.items())[:limit]}; only duckdb {list(only_b.items())[:limit]}"
    )
