"""Resharding a corpus by minimum-cost flow.

The rows of every old shard are dealt into small blocks.  Given the old shards'
sizes and the new shards' capacities, a minimum-cost flow decides how many
bytes go from each old shard to each new one, at a cost for every byte that
leaves its shard.  Whole blocks then follow the flow, and only the shards that
lose or gain blocks are written again.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from granary.config import work_dir

# Blocks of the whole corpus.  The plan on the driver holds one row for each,
# however many documents there are.
BLOCKS = 65_536

# Bytes that a record takes besides its text.
RECORD_BYTES = 8


def cheapest_flow(sizes: list[int], capacities: list[int], cost) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one at the least total cost.

    ``cost(old, new)`` is the price of a byte.  Capacities sum to at least the
    sizes.  Each round sends as much as fits along the cheapest remaining path,
    which may take back bytes that an earlier round has sent.
    """
    sent: dict[tuple[int, int], int] = {}
    supply, room = list(sizes), list(capacities)
    n_old, n_new = len(sizes), len(capacities)
    potential = [0] * (n_old + n_new)
    while any(supply):
        distance = [float("inf")] * (n_old + n_new)
        before = [-1] * (n_old + n_new)
        queue = [(-potential[i], i) for i in range(n_old) if supply[i]]
        for start_at, i in queue:
            distance[i] = start_at
        heapq.heapify(queue)
        while queue:
            so_far, at = heapq.heappop(queue)
            if so_far > distance[at]:
                continue
            if at < n_old:
                steps = ((n_old + j, cost(at, j)) for j in range(n_new))
            else:
                j = at - n_old
                steps = ((i, -cost(i, j)) for i in range(n_old) if sent.get((i, j)))
            for to, price in steps:
                reached = so_far + price + potential[at] - potential[to]
                if reached < distance[to]:
                    distance[to], before[to] = reached, at
                    heapq.heappush(queue, (reached, to))
        potential = [p + d if d < float("inf") else p for p, d in zip(potential, distance)]
        end = min(
            (n_old + j for j in range(n_new) if room[j]),
            key=lambda node: (potential[node], node),
        )
        path = [end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        path.reverse()
        start = path[0]
        hops = list(zip(path, path[1:]))
        amount = min(
            supply[start],
            room[end - n_old],
            *(sent[b, a - n_old] for a, b in hops if a >= n_old),
        )
        for a, b in hops:
            if a < n_old:
                sent[a, b - n_old] = sent.get((a, b - n_old), 0) + amount
            else:
                sent[b, a - n_old] -= amount
        supply[start] -= amount
        room[end - n_old] -= amount
    return {pair: amount for pair, amount in sent.items() if amount}


def place_blocks(blocks: pd.DataFrame, old_shards: int, new_shards: int) -> pd.DataFrame:
    """Give each block its new ``shard`` and the ``first_slot`` of its rows there.

    ``blocks`` has the columns ``old_shard``, ``block``, ``bytes`` and ``rows``.
    All new shards have equal capacities.  A flow seldom ends at the edge of a
    block: large blocks are placed first, each where most of its shard's flow is
    still open, so that what remains uneven is about the smallest blocks.
    """
    sizes = np.zeros(old_shards, np.int64)
    np.add.at(sizes, blocks["old_shard"], blocks["bytes"])
    total = int(sizes.sum())
    capacities = [total // new_shards + (j < total % new_shards) for j in range(new_shards)]
    flow = cheapest_flow(sizes.tolist(), capacities, lambda old, new: int(old != new))
    open_flow = np.zeros((old_shards, new_shards), np.int64)
    for (old, new), amount in flow.items():
        open_flow[old, new] = amount
    allowed = open_flow > 0
    room = np.array(capacities)
    blocks = blocks.sort_values(["bytes", "old_shard", "block"], ascending=[False, True, True])
    chosen = []
    for old, size in zip(blocks["old_shard"], blocks["bytes"]):
        targets = np.flatnonzero(allowed[old])
        fits = np.minimum(open_flow[old, targets], room[targets])
        new = targets[np.argmax(fits)]
        open_flow[old, new] -= size
        room[new] -= size
        chosen.append(new)
    placed = blocks.assign(shard=np.array(chosen, np.int32))
    placed = placed.sort_values(["shard", "old_shard", "block"])
    rows = placed.groupby("shard")["rows"]
    return placed.assign(first_slot=rows.cumsum() - placed["rows"])


def record_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def own_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _in_blocks(docs: DataFrame, old_shard: Column, old_shards: int, kept: str = "*") -> DataFrame:
    """The columns ``kept`` of each row, as ``doc``, with its old shard, size and block."""
    crc32 = text_crc32(F.col("text"))
    block = F.pmod(F.xxhash64("doc_id", crc32), F.lit(max(1, BLOCKS // old_shards)))
    return docs.select(
        F.struct(kept).alias("doc"),
        record_size(F.col("text")).alias("size"),
        crc32.alias("text_crc32"),
        old_shard.cast("int").alias("old_shard"),
        block.cast("int").alias("block"),
    )


def plan_blocks(docs: DataFrame, old_shard: Column, old_shards: int, new_shards: int) -> DataFrame:
    """``(old_shard, block, shard, first_slot)``: where each block of rows goes.

    One row for each of at most ``BLOCKS`` blocks, or one for each old shard.
    """
    blocks = (
        _in_blocks(docs, old_shard, old_shards)
        .groupBy("old_shard", "block")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .toPandas()
    )
    placed = place_blocks(blocks, old_shards, new_shards)
    return docs.sparkSession.createDataFrame(
        placed[["old_shard", "block", "shard", "first_slot"]],
        "old_shard int, block int, shard int, first_slot long",
    )


def _placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows in blocks with their ``shard`` and ``slot``.

    A row's block follows from the row itself and the plan is small, so rows travel
    once: to the task that numbers and writes their part of a shard.
    """
    block = ["shard", "old_shard", "block"]
    in_block = Window.partitionBy(*block).orderBy("doc.doc_id", "text_crc32", "size")
    return (
        rows.join(F.broadcast(plan), ["old_shard", "block"])
        .repartitionByRange(*block)
        .withColumn("slot", F.col("first_slot") + F.row_number().over(in_block) - 1)
    )


def reshard(docs: DataFrame, old_shard: Column, old_shards: int, new_shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, old_shard, shard, slot)`` for every row.

    ``old_shard`` gives a row's present shard, from 0.  The new shards hold
    nearly equal numbers of bytes, and ``slot`` numbers a shard's rows from 0
    without gaps.  NULL texts have no bytes besides the record's own; a NULL id
    is an id like any other, and repeated rows get a slot each.  Other columns
    are ignored.
    """
    plan = plan_blocks(docs, old_shard, old_shards, new_shards)
    rows = _in_blocks(docs, old_shard, old_shards, "doc_id")
    return _placed(rows, plan).select("doc.doc_id", "size", "text_crc32", "old_shard", "shard", "slot")


def rewrite_affected(
    docs: DataFrame,
    old_shard: Column,
    plan: DataFrame,
    old_paths: dict[int, str] | int,
    target: str | None = None,
    place: str | None = None,
) -> dict[int, str]:
    """Write the shards that lose or gain rows and return every new shard's path.

    ``plan`` comes from :func:`plan_blocks`.  A shard whose rows all stay, and which
    gets no others, keeps its old path.  Where no shard is stored yet, ``old_paths``
    is their number, and all are written.  With ``place``, a column of that name
    holds each row's ``shard``, ``slot`` and ``old_shard``.  Old files are never
    changed.
    """
    target = target or work_dir(docs.sparkSession, "shards")
    pairs = [tuple(r) for r in plan.select("old_shard", "shard").distinct().collect()]
    used = {new for _, new in pairs}
    affected = used
    if isinstance(old_paths, dict):
        affected = {shard for old, new in pairs if old != new for shard in (old, new)}
    old_shards = old_paths if isinstance(old_paths, int) else len(old_paths)
    changed = sorted(affected & used)
    folder = own_name(docs, "_shard")
    if changed:
        rows = _placed(_in_blocks(docs, old_shard, old_shards), plan.where(F.col("shard").isin(changed)))
        placed = [F.struct("shard", "slot", "old_shard").alias(place)] if place else []
        rows.select("doc.*", *placed, F.col("shard").alias(folder)).write.partitionBy(folder).parquet(target)
    return {s: f"{target}/{folder}={s}" if s in affected else old_paths[s] for s in sorted(used)}
