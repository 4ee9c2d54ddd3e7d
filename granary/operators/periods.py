"""Histories as periods: when each value began to hold and when it ended.

A history has one row per key and ``valid_from``; its values hold until the next row
of the key.  Periods include ``valid_from`` and exclude ``valid_to``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.schemas import OPEN_END

START = "0001-01-01 00:00:00"


def to_periods(history: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The longest periods in which no value changes: ``keys``, ``valid_from``,
    ``valid_to`` and ``values``.  The last period of a key ends at the open end."""
    by_time = Window.partitionBy(*keys).orderBy("valid_from")
    state = F.struct(*values)
    return (
        history.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_time)))
        .where("NOT _same")
        .select(
            *keys,
            "valid_from",
            F.coalesce(F.lead("valid_from").over(by_time), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
            *values,
        )
    )


def look_up_over_time(
    periods: DataFrame, history: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """``periods`` cut where the looked-up ``values`` change, with these values.

    ``history`` holds the values by the same ``keys`` (NULL matches NULL).  Before its
    first row, and for keys it lacks, the values are NULL.
    """
    before = history.select(*keys).distinct().withColumn("valid_from", F.lit(START).cast("timestamp_ntz"))
    steps = to_periods(history.unionByName(before, allowMissingColumns=True), keys, values).select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        *values,
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return (
        periods.join(steps, same, "left")
        .where("_from IS NULL OR _from < valid_to AND _to > valid_from")
        .withColumns({
            "valid_from": F.greatest("valid_from", "_from"),
            "valid_to": F.least("valid_to", "_to"),
        })
        .drop("_from", "_to", *[f"_{k}" for k in keys])
    )


def merge_histories(
    histories: Sequence[tuple[DataFrame, Sequence[str]]], key: str
) -> DataFrame:
    """Periods of the joint state of several histories of one key.

    Each history comes with the names of its values; until its first row they are NULL.
    """
    parts = [f"_h{i}" for i in range(len(histories))]
    changes = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            history.select(key, "valid_from", F.struct(*values).alias(part))
            for part, (history, values) in zip(parts, histories)
        ],
    )
    at_once = changes.groupBy(key, "valid_from").agg(*[F.max(p).alias(p) for p in parts])
    so_far = Window.partitionBy(key).orderBy("valid_from")
    known = at_once.select(
        key, "valid_from", *[F.last(p, ignorenulls=True).over(so_far).alias(p) for p in parts]
    )
    names = [v for _, values in histories for v in values]
    state = [F.col(p)[v].alias(v) for p, (_, values) in zip(parts, histories) for v in values]
    return to_periods(known.select(key, "valid_from", *state), [key], names)
