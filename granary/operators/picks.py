"""Newest or earliest row per key, as an aggregate.

Picking one row per key with ``min(struct(order..., values...))`` is an
ordinary hash aggregate: Spark combines partial results before the shuffle, so
a key that holds a large share of the rows never lands whole in one task, as
it would under a ``row_number`` window.  Ties are broken by the remaining
struct fields, which gives a total, repeatable order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _sql(c: str) -> str:
    return f"`{c}`" if c.isidentifier() else c


def descending(ts: str) -> str:
    """SQL sort value that orders a timestamp newest first (exact for any zone)."""
    return f"-timestampdiff(MICROSECOND, {_EPOCH_NTZ}, cast({_sql(ts)} as timestamp_ntz))"


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """One row per key: the smallest by ``order``, then by ``columns``.

    ``order`` holds column names or SQL expressions.  Returns ``keys``
    followed by ``columns`` (taken from the picked row).
    """
    # Each value is stored once, whether it orders the rows, is returned or both.
    values = list(dict.fromkeys([*order, *columns]))
    fields = [f"{_sql(v)} AS _v{i}" for i, v in enumerate(values)]
    picked = df.groupBy(*keys).agg(F.expr(f"min(struct({', '.join(fields)}))").alias("_pick"))
    return picked.select(
        *keys, *[F.col(f"_pick._v{values.index(c)}").alias(c) for c in columns]
    )


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_break: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Row with the earliest ``ts`` per key; ties go to the smallest ``tie_break``."""
    return pick_per_key(df, keys, [ts, *tie_break], columns)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_break: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Row with the latest ``ts`` per key; ties go to the smallest ``tie_break``."""
    return pick_per_key(df, keys, [descending(ts), *tie_break], columns)
