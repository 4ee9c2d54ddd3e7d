"""Hash keys and hashdiffs of the history vault.

A value is normalised before hashing: cast to string (decimals keep their
scale, dates print as yyyy-MM-dd, booleans as TRUE/FALSE), stripped of
surrounding U+0020 spaces, upper-cased, and '' is read as NULL.  Keys and
hashdiffs are 32 lower-case hex digits of MD5.

* A one-column key is NULL when its value is.
* A composite key joins the values in declared order with ``||``, writing NULL
  as ``^^``; it is NULL when every value is.
* A hashdiff is a composite over columns sorted by name and is never NULL, so a
  change of case or of surrounding spaces alone is not a change.

Inputs are column names or SQL expressions (``str``) or ``Column`` objects.
With text inputs a whole key is one SQL expression, built in a single call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "^^"
SEPARATOR = "||"


def _sql(c: str) -> str:
    """A column name as a quoted identifier; other SQL text as it is."""
    return f"`{c}`" if c.isidentifier() else c


def _norm_sql(c: str) -> str:
    # CASE rather than nullif: Spark rewrites nullif through a shared
    # sub-expression, which keeps the optimizer from dropping a whole-row
    # dedupe below a duplicate-insensitive pick.
    text = f"upper(trim(cast({_sql(c)} as string)))"
    return f"CASE WHEN {text} <> '' THEN {text} END"


def _norm_col(c: Column) -> Column:
    text = F.upper(F.trim(c.cast("string")))
    return F.when(text != "", text)


def normalise(c: Column | str) -> Column:
    """Text form of a value as hashed: trimmed, upper-case, '' as NULL."""
    return F.expr(_norm_sql(c)) if isinstance(c, str) else _norm_col(c)


def hash_key(c: Column | str) -> Column:
    """MD5 of one normalised business key; NULL stays NULL."""
    if isinstance(c, str):
        return F.expr(f"md5({_norm_sql(c)})")
    return F.md5(_norm_col(c))


def _joined_sql(parts: Sequence[str]) -> str:
    marked = ", ".join(f"coalesce({p}, '{NULL_MARK}')" for p in parts)
    return f"concat_ws('{SEPARATOR}', {marked})"


def _joined_col(parts: Sequence[Column]) -> Column:
    return F.concat_ws(SEPARATOR, *[F.coalesce(p, F.lit(NULL_MARK)) for p in parts])


def hash_composite_key(cols: Sequence[Column | str]) -> Column:
    """MD5 of several keys in declared order; NULL when every key is NULL."""
    if len(cols) == 1:
        return hash_key(cols[0])
    if all(isinstance(c, str) for c in cols):
        parts = [_norm_sql(c) for c in cols]
        all_null = " AND ".join(f"{p} IS NULL" for p in parts)
        return F.expr(f"CASE WHEN {all_null} THEN NULL ELSE md5({_joined_sql(parts)}) END")
    parts = [normalise(c) for c in cols]
    any_set = parts[0].isNotNull()
    for p in parts[1:]:
        any_set = any_set | p.isNotNull()
    return F.when(any_set, F.md5(_joined_col(parts)))


def hash_diff_sql(cols: Sequence[str] | Mapping[str, str]) -> str:
    """SQL text of ``hash_diff`` for column names or SQL expressions."""
    items = sorted(cols.items()) if isinstance(cols, Mapping) else [(n, n) for n in sorted(cols)]
    return f"md5({_joined_sql([_norm_sql(v) for _, v in items])})"


def hash_diff(cols: Sequence[str] | Mapping[str, Column | str]) -> Column:
    """Fingerprint of a payload: columns sorted by name, never NULL.

    ``cols`` is a list of column names, or a mapping from the name a value is
    sorted under to the column (or SQL expression) that supplies it.
    """
    items = sorted(cols.items()) if isinstance(cols, Mapping) else [(n, n) for n in sorted(cols)]
    if all(isinstance(v, str) for _, v in items):
        return F.expr(hash_diff_sql(dict(items)))
    return F.md5(_joined_col([normalise(v) for _, v in items]))
