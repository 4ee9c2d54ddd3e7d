"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.config import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
    )


def _attach_least(links: DataFrame) -> DataFrame:
    """``(node, root, least)``: the least neighbour of ``node``, itself included.

    The minimum is combined before the shuffle and joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    return links.join(least, "node").select(
        "node", "root", F.least("node", "least").alias("least")
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, component)`` for every node that has an edge to another.

    ``component`` is the smallest node reachable.  Edges with a NULL end are
    ignored.  The two alternating steps replace each node's links by links to
    its least neighbour until every component is a star around its smallest
    node; the number of steps grows with the logarithm of the longest path.
    Every step is checkpointed, so lost executors cost one step at most.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        both = links.union(links.select("root", "node"))
        larger = (
            _attach_least(both)
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        starred = _attach_least(larger)
        links = (
            starred.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(starred.select("node", F.col("least").alias("root")))
            .where(F.col("node") != F.col("root"))
            .distinct()
            .checkpoint()
        )
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.union(roots).select("node", F.col("root").alias("component"))
