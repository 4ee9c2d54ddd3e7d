"""Theta joins whose condition is an OR of equality rules.

Spark plans ``a = x OR b = y`` as a nested-loop join.  ``match_any_key``
rewrites it as one equi-join per rule; each later rule drops the pairs an
earlier rule already matched, so every matching pair appears exactly once and
carries the number of the first rule that holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinRule:
    """Equalities between a left and a right column, plus an optional
    condition on the right side (for example ``status = 'success'``)."""

    pairs: Sequence[tuple[str, str]]
    right_filter: Column | None = field(default=None, compare=False)

    def condition(self) -> Column:
        cond = reduce(
            lambda a, b: a & b, [F.col(l) == F.col(r) for l, r in self.pairs]
        )
        if self.right_filter is not None:
            cond = cond & self.right_filter
        return cond


def match_any_key(
    left: DataFrame,
    right: DataFrame,
    rules: Sequence[JoinRule],
    rule_col: str = "first_rule",
) -> DataFrame:
    """Inner join on ``rule_1 OR rule_2 OR ...`` as a union of equi-joins.

    ``left`` and ``right`` must not share column names.  NULL never equals
    anything.  The result has every column of both sides plus ``rule_col``.
    """
    parts = []
    for i, rule in enumerate(rules):
        r = right if rule.right_filter is None else right.where(rule.right_filter)
        cond = reduce(
            lambda a, b: a & b, [left[l] == r[rr] for l, rr in rule.pairs]
        )
        joined = left.join(r, cond, "inner")
        for earlier in rules[:i]:
            joined = joined.where(~F.coalesce(earlier.condition(), F.lit(False)))
        parts.append(joined.withColumn(rule_col, F.lit(i + 1)))
    return reduce(lambda a, b: a.unionByName(b), parts)
