"""Set operations used by the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate rows by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def add_default_member(dim: DataFrame, member: DataFrame) -> DataFrame:
    """Distinct union of a dimension with a catch-all member row."""
    return dim.unionByName(member).distinct()
