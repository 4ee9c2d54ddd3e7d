"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = [
    "grant_applications",
    "registry_entries",
    "registry_failures",
    "lookup_log",
    "audience_labels",
    "audience_categories",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, json_text: bool = False):
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if json_text and isinstance(v, str):
        return _norm(json.loads(v))
    return v


def normalise(rows, cols, json_cols=()) -> Counter:
    return Counter(
        tuple(_norm(v, c in json_cols) for v, c in zip(r, cols)) for r in rows
    )


def diff(spark_df, folder: str, sql: str, json_cols=()) -> str:
    """Empty string when equal; otherwise a short description."""
    cols = spark_df.columns
    d_cols, d_rows = duck_rows(folder, sql)
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {cols} vs sql {d_cols}"
    s = normalise([tuple(r) for r in spark_df.collect()], cols, json_cols)
    d = normalise(d_rows, cols, json_cols)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return (
        f"{sum(s.values())} spark rows vs {sum(d.values())} sql rows; "
        f"only spark: {only_s}; only sql: {only_d}"
    )
