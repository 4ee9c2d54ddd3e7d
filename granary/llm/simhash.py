"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in few bits are linked, and linked documents form a
component.

Two fingerprints that differ in at most ``d`` bits agree on at least ``k`` of
``d + k`` blocks of bits.  Each distinct fingerprint therefore goes to one
shard for every choice of ``k`` blocks, named by those blocks' bits, and every
near pair meets in some shard.  A shard's fingerprints form a BK-tree, which
the shard's fingerprints search.  ``k`` follows from the number of distinct
fingerprints, so that shards stay small at any scale.  Where one shard is still
large, its tree is cut into trees of bounded size and each of them is sent all
of the shard's fingerprints as queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.config import checkpoint_root
from granary.llm.bktree import BkForest, merge_labels
from granary.operators.components import connected_components

HASH_SEED = 42

# Fingerprints that a shard should hold on average, and a single tree at most.
SHARD_SIZE = 256
TREE_SIZE = 8192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's shingles as a signed 64-bit number.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text with fewer words than a shingle has one shingle; without words, or
    for NULL, the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())
        ],
        dtype="<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def shard_masks(distinct: int, max_distance: int) -> list[int]:
    """Bit masks of the shards to which a fingerprint goes."""
    for kept in range(1, 64 - max_distance):
        blocks = max_distance + kept
        if distinct <= SHARD_SIZE << (64 * kept // blocks) or kept == 4:
            break
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [sum(chosen) for chosen in combinations(masks, kept)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shard_links(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links found in the trees of one partition, whose rows are sorted by tree.

    For each tree only a spanning set of links leaves the task, at most one for
    each fingerprint.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        tree = rows[["shard", "part"]].to_numpy()
        last = np.flatnonzero((tree != tree[-1]).any(axis=1))
        cut = last[-1] + 1 if len(last) else 0
        held = rows.iloc[cut:]
        if cut:
            yield _tree_links(rows.iloc[:cut], max_distance)
    if held is not None and len(held):
        yield _tree_links(held, max_distance)


def _tree_links(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    tree = rows[["shard", "part"]].to_numpy()
    starts = np.r_[True, (tree[1:] != tree[:-1]).any(axis=1)]
    groups = np.cumsum(starts) - 1
    useful = (np.bincount(groups) > 1)[groups]
    # A tree needs at least one planted value; queries alone find nothing.
    planted = rows["planted"].to_numpy()
    useful &= (np.bincount(groups, weights=planted) > 0)[groups]
    values = rows["fingerprint"].to_numpy().view(np.uint64)[useful]
    ids = rows["doc_id"].to_numpy()[useful]
    planted, groups = planted[useful], groups[useful]
    if not len(values):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    groups = np.unique(groups, return_inverse=True)[1]
    at = np.flatnonzero(planted)
    forest = BkForest(values[at], groups[at])
    labels = np.arange(len(values))
    for query, node in forest.search(values, groups, max_distance):
        merge_labels(labels, query, at[node])
    joined = labels != np.arange(len(values))
    return pd.DataFrame({"a": ids[joined], "b": ids[labels[joined]]})


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance``.

    ``distinct`` holds one row ``(fingerprint, doc_id)`` for each fingerprint.
    """
    masks = shard_masks(distinct.count(), max_distance)
    shards = F.array(
        *(
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))))
            for i, m in enumerate(masks)
        )
    )
    rows = distinct.select("fingerprint", "doc_id", F.explode(shards).alias("shard"))
    large = (
        rows.groupBy("shard")
        .count()
        .where(F.col("count") > TREE_SIZE)
        .select("shard", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    spread = (
        rows.join(large, "shard", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "shard", "part", "fingerprint", "doc_id",
            (F.col("own") == F.col("part")).alias("planted"),
        )
    )
    return (
        spread.repartition("shard", "part")
        .sortWithinPartitions("shard", "part")
        .mapInPandas(lambda it: _shard_links(it, max_distance), "a long, b long")
    )


def components(printed: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, component_id)`` for each fingerprint of ``printed`` that has a ``doc_id``."""
    distinct = (
        printed.where("doc_id is not null")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
        .checkpoint()
    )
    linked = connected_components(near_links(distinct, max_distance), "a", "b")
    return distinct.join(linked, distinct.doc_id == linked.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_distance`` bits.  Texts without
    words, and NULL texts, have fingerprint 0 and are linked like any other.
    Repeated rows are each returned.  A row without ``doc_id`` gets the
    component of its fingerprint but names none; if no row of that fingerprint
    has an id, its component is NULL.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    printed = docs.select(
        "doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")
    ).checkpoint()
    return printed.join(components(printed, max_distance), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows without ``doc_id`` stay.  Rows that share an id stay or go together.
    """
    gone = (
        near_duplicates(docs, shingle_words, max_distance)
        .where(F.col("component_id") < F.col("doc_id"))
        .select("doc_id")
        .distinct()
    )
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
