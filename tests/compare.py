"""Row-set comparison of Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

from habitat.sources.tables import RAW_TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, float):
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=repr))
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def differences(spark_df, folder: str, sql: str) -> str | None:
    """None when both sides hold the same rows and column names, else a short report."""
    names, expected = duckdb_result(folder, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {names}"
    got = normalize_rows([tuple(r) for r in spark_df.collect()])
    want = normalize_rows(expected)
    if got == want:
        return None
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return f"{sum((want - got).values())} rows missing, {sum((got - want).values())} extra; e.g. missing {missing} extra {extra}"
