"""Spelling variants of words, grouped under their most frequent form.

A permuterm index holds every rotation of a word that ends in a terminator.  If the
rotation starts right after an edited character, that character comes last, so all
words that differ there share the rotation up to it::

    then$  ->  n$th|e        than$  ->  n$th|a        thn$  ->  n$th|

Sorted by that prefix, the words one replacement, insertion or deletion apart stand
side by side.  A prefix has at most one word for each letter and one without, however
common its words are.  Each word then takes the best neighbour and the number of
neighbours of its prefixes; pairs are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.config import materialize

TERMINATOR = "$"

# A word's form is at least twice as frequent, so no chain of forms is longer than
# the bits of a count, and doubling the steps this often reaches its end.
DOUBLINGS = 6


def word_counts(docs: DataFrame, slip_every: int, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)``: words of all texts with at least ``min_count`` occurrences.

    Words are runs of Latin letters with A-Z in lower case.  In one of
    ``slip_every`` pairs of document and word a letter is left out, at a place
    that their CRC-32 fixes, as a typing slip would.
    """
    runs = docs.select(
        F.col("doc_id").cast("string").alias("id"),
        F.explode(F.expr(r"regexp_extract_all(text, '[A-Za-z\\u00C0-\\u00FF]+', 0)")).alias("run"),
    ).select("id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("run"))
    hashed = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("h"))
    slipped = F.expr(
        "concat(substring(run, 1, int(h % char_length(run))), substring(run, int(h % char_length(run)) + 2))"
    )
    words = hashed.select(F.when(F.col("h") % slip_every == 0, slipped).otherwise(F.col("run")).alias("word"))
    return (
        words.where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, split into ``prefix`` and edited character.

    Rotations of the whole word have no edited character.  ``first`` is false where
    the character before the edited one is the same: leaving out either gives the
    same word, which must count once.
    """
    places = words.select("word", "n", F.explode(F.expr("sequence(1, char_length(word) + 1)")).alias("i"))
    head, tail = "substring(word, 1, i - 1)", "substring(word, {})"
    edited = places.where("i <= char_length(word)").selectExpr(
        f"concat({tail.format('i + 1')}, '{TERMINATOR}', {head}) AS prefix",
        "word",
        "n",
        "substring(word, i, 1) AS edited",
        "i = 1 OR substring(word, i, 1) != substring(word, i - 1, 1) AS first",
    )
    whole = places.selectExpr(
        f"concat({tail.format('i')}, '{TERMINATOR}', {head}) AS prefix", "word", "n", "'' AS edited", "true AS first"
    )
    return edited.unionByName(whole)


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for words one edit from another.

    ``form`` is the most frequent neighbour, the first in code-point order among
    equals.
    """
    groups = (
        rotations(words)
        .groupBy("prefix")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "edited", "first"))).alias("near"))
        .where(F.size("near") > 1)
        .select("near", F.explode("near").alias("me"))
    )
    # A word with the character replaced, or without it if this is its first place.
    others = F.expr(
        "filter(near, o -> o.word != me.word AND o.first AND me.first OR o.word != me.word AND o.edited != '' AND me.edited != '')"
    )
    found = groups.select("me.word", others.alias("others")).where(F.size("others") > 0)
    return (
        found.groupBy("word")
        .agg(
            F.sum(F.size("others")).alias("n_near"),
            F.min(F.struct(F.col("others")[0]["minus_n"].alias("minus_n"), F.col("others")[0]["word"].alias("word"))).alias("best"),
        )
        .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.minus_n")).alias("form_n"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        reached = materialize(reached)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(onward, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            break
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))
    return reached


def group_variants(docs: DataFrame, slip_every: int = 97, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs``.

    Two words are near if one inserted, deleted or replaced character separates
    them.  A word's form is its most frequent near word, if that is at least twice
    as frequent as the word.  NULL and empty texts have no words, repeated rows count
    again, ids may be NULL (then no slip is made), and other columns are ignored.
    """
    words = materialize(word_counts(docs, slip_every, min_length, min_count))
    near = materialize(neighbours(words))
    forms = words.join(near, "word").where(F.col("form_n") >= 2 * F.col("n")).select("word", "form", "form_n")
    ends = roots(forms)
    return (
        words.join(near.select("word", "n_near"), "word", "left")
        .join(forms, "word", "left")
        .join(ends, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
