"""Exact join of short texts that differ by a few typing slips.

Long texts meet on their rarest character sequences: an edit changes at most ``GRAM``
sequences of a text, so of its ``edits * GRAM + 1`` rarest ones at least one is also
among the rarest of every text in reach.  Common beginnings, such as a legal form, are
therefore never compared.  Texts too short for that meet on what remains of them when
up to ``edits`` characters are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters in a sequence.
GRAM = 4


def _grams(texts: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(1), F.length("text") - (GRAM - 1))
    return texts.select("text", F.explode(starts).alias("at")).select(
        "text", "at", F.substr("text", "at", F.lit(GRAM)).alias("gram")
    )


def _rarest(grams: DataFrame, counts: DataFrame, size: int, name: str) -> DataFrame:
    """The ``size`` rarest sequences of each text, repeats counted."""
    ranked = F.sort_array(F.collect_list(F.struct("n", "gram", "at")))
    return (
        grams.join(counts.hint("merge"), "gram")
        .groupBy(F.col("text").alias(name))
        .agg(F.slice(ranked, 1, size).alias("first"))
        .select(name, F.explode(F.array_distinct("first.gram")).alias("key"))
    )


def _shortened(text: Column, edits: int) -> Column:
    """The text with each choice of up to ``edits`` characters left out."""
    found = F.array(text)
    for _ in range(edits):
        without_one = F.transform(
            found,
            lambda v: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
                lambda i: F.concat(F.substr(v, F.lit(1), i - 1), F.substr(v, i + 1)),
            ),
        )
        found = F.array_union(found, F.flatten(without_one))
    return found


def near_strings(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """``(left, right, edits)``: each pair of texts at most ``edits`` edits apart.

    Both inputs have one column ``text``.  An edit inserts, deletes or replaces one
    character.  NULL is near nothing; repeated rows change nothing.
    """
    left, right = (side.where("text IS NOT NULL").distinct() for side in (left, right))
    size = edits * GRAM + 1
    long = size + GRAM - 1
    grams = [_grams(side.where(F.length("text") >= long)) for side in (left, right)]
    # Each text stands here many times over, which size estimates miss.  Joins that sort
    # both sides never gather one of them on the driver.
    counts = grams[0].union(grams[1]).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    by_gram = _rarest(grams[0], counts, size, "left").join(
        _rarest(grams[1], counts, size, "right").hint("merge"), "key"
    )
    short = [
        side.where(F.length("text") < long + edits).select(
            F.col("text").alias(name), F.explode(_shortened(F.col("text"), edits)).alias("key")
        )
        for side, name in ((left, "left"), (right, "right"))
    ]
    by_rest = short[0].join(short[1].hint("merge"), "key")
    # Most pairs that meet are too far apart, so they are compared before any shuffle.
    near_length = F.abs(F.length("left") - F.length("right")) <= edits
    return (
        by_gram.select("left", "right")
        .union(by_rest.select("left", "right"))
        .where(near_length)
        .select("left", "right", F.levenshtein("left", "right", edits).alias("edits"))
        .where("edits >= 0")
        .distinct()
    )
