"""Comparing a Spark result with a DuckDB statement of the same table."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "invoice_lines",
    "invoice_export_text",
    "invoice_month_reissue",
    "country_aliases",
    "country_regions",
    "category_keywords",
    "operator_notes",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{sum((a - b).values())} rows only in spark, e.g. {only_a}\n{sum((b - a).values())} only in duckdb, e.g. {only_b}"
