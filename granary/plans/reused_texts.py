"""Applications that reuse each other's long texts, word for word or nearly so.

Two texts are alike when they share at least four fifths of their distinct phrases.
Comparing all pairs is out of the question, so phrases are put in one order, the
rarest first.  Texts that are alike must then share a phrase among the first fifth
of each, and only texts that meet there are compared.

Where many texts are near copies, they would all meet each other.  Each text is
therefore first compared with one leader of every phrase, the smallest text that has
it.  Texts with the same leader belong together already, so only pairs with different
leaders are looked at further.  No pair is lost by this, however common its phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.config import materialize
from granary.operators.components import connected_components

REQUEST_HK = "hub_grant_request_hk"
TEXT_COLUMNS = ["description", "goal", "tasks", "soc_signif"]

# Alike texts share at least so many of all distinct phrases of both: 4 of 5.
SHARED, OF = 4, 5


def _phrases(words: str) -> Column:
    """Distinct hashed runs of three words; a shorter text is one phrase."""
    return F.expr(
        f"""array_distinct(transform(
            sequence(1, greatest(size({words}) - 2, 1)),
            i -> xxhash64(array_join(slice({words}, i, 3), ' '))))"""
    )


def text_phrases(applications: DataFrame) -> DataFrame:
    """``(text_column, request, phrases)`` for every text that has a word."""
    texts = applications.select(
        REQUEST_HK,
        F.explode(
            F.array(*(F.struct(F.lit(c).alias("text_column"), F.col(c).alias("text")) for c in TEXT_COLUMNS))
        ).alias("_t"),
    ).select("_t.text_column", REQUEST_HK, F.expr(r"regexp_extract_all(_t.text, '[\\p{L}\\p{Nd}]+', 0)").alias("words"))
    lowered = texts.where(F.size("words") > 0).withColumn("words", F.transform("words", F.lower))
    return lowered.select("text_column", REQUEST_HK, _phrases("words").alias("phrases"))


def rarest_phrases(texts: DataFrame) -> DataFrame:
    """The phrases of which alike texts share at least one, with their place in the text."""
    rows = texts.select("node", "size", "text_column", F.explode("phrases").alias("phrase"))
    common = rows.groupBy("text_column", "phrase").agg(F.count(F.lit(1)).alias("texts"))
    in_order = Window.partitionBy("node").orderBy("texts", "phrase")
    needed = F.ceil(F.col("size") * SHARED / OF)
    return (
        rows.join(common, ["text_column", "phrase"])
        .withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= F.col("size") - needed + 1)
        .select("text_column", "phrase", "node", "size", "place")
    )


def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of texts that share enough phrases."""
    sides = [texts.select(F.col("node").alias(side), F.col("phrases").alias(f"{side}_phrases")) for side in "ab"]
    both = F.size("a_phrases") + F.size("b_phrases")
    shared = F.size(F.array_intersect("a_phrases", "b_phrases"))
    return (
        pairs.join(sides[0], "a").join(sides[1], "b").where(shared * (SHARED + OF) >= both * SHARED).select("a", "b")
    )


def _may_be_alike(a: str, b: str) -> Column:
    """Whether the lengths of two texts and the places of a phrase they share allow it."""
    return F.expr(
        f"""least({a}.size, {b}.size) * {OF} >= greatest({a}.size, {b}.size) * {SHARED}
        AND (least({a}.place, {b}.place) + least({a}.size - {a}.place, {b}.size - {b}.place)) * {SHARED + OF}
            >= ({a}.size + {b}.size) * {SHARED}"""
    )


def alike_links(texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all texts which a chain of alike texts joins."""
    rare = materialize(rarest_phrases(texts))
    key = ["text_column", "phrase"]
    first = rare.groupBy(*key).agg(F.min(F.struct("node", "size", "place")).alias("leader"))
    met = (
        rare.alias("a")
        .join(first.select(*key, "leader.*").alias("b"), key)
        .where(F.expr("a.node > b.node") & _may_be_alike("a", "b"))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    led = materialize(alike(met.distinct(), texts).groupBy("a").agg(F.min("b").alias("b")))
    leaders = led.select(F.col("a").alias("node"), F.col("b").alias("leader"))
    with_leader = rare.join(leaders, "node", "left").withColumn("leader", F.coalesce("leader", "node"))
    rest = (
        with_leader.alias("a")
        .join(with_leader.alias("b"), key)
        .where(F.expr("a.node > b.node AND a.leader != b.leader") & _may_be_alike("a", "b"))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    return led.union(alike(rest.distinct(), texts))


def group_reused_texts(applications: DataFrame) -> DataFrame:
    """``(text_column, hub_grant_request_hk, group_key, group_size)``.

    One row for each text that is alike another application's in the same column,
    or joined to one by a chain of alike texts.  ``applications`` holds one row per
    request.
    """
    phrases = text_phrases(applications).withColumn(
        "same", F.sha2(F.array_join(F.array_sort("phrases"), ","), 256)
    )
    # Texts of the same phrases are compared once, under the smallest request.
    members = materialize(phrases)
    texts = materialize(
        members.groupBy("text_column", "same")
        .agg(F.min(F.struct(REQUEST_HK, "phrases")).alias("_first"))
        .select(
            "text_column",
            "same",
            # A short number, as it goes along with every phrase.
            F.monotonically_increasing_id().alias("node"),
            F.col(f"_first.{REQUEST_HK}").alias("first"),
            F.col("_first.phrases").alias("phrases"),
            F.size("_first.phrases").alias("size"),
        )
    )
    joined = connected_components(alike_links(texts), "a", "b")
    found = texts.select("text_column", "same", "first", "node").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    keys = found.groupBy("component").agg(F.min("first").alias("group_key"))
    groups = found.join(keys, "component").select("text_column", "same", "group_key")
    grouped = members.select("text_column", REQUEST_HK, "same").join(groups, ["text_column", "same"])
    sizes = grouped.groupBy("text_column", "group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes.where("group_size > 1"), ["text_column", "group_key"]).select(
        "text_column", REQUEST_HK, "group_key", "group_size"
    )
