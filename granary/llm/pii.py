"""Personal data in texts: valid forms, and likely ones chosen by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers of valid form are
always reported.  Generators with loose patterns propose further spans, which may
overlap.  Gradient-boosted trees learn from the valid spans what personal data
looks like by format and context, but not by the feature that made a span valid,
such as a plus sign.  They thereby recognise data that is written differently.
Their counterexamples are numbers known to be something else, such as dates, part
numbers and long numbers that fail the card check.  All other proposals may be
either; they are scored, and reported if their score passes a threshold that keeps
the wanted precision on examples held out from training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.config import checkpoint_root
from granary.llm.spans import find_spans, span_texts

# Digits of ``s.match``, and the digit sum of the Luhn check over them.
_DIGITS = "regexp_replace(s.match, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, char_length({_DIGITS})), 0, (total, i) -> total + cast(if(
    i % 2 = 0,
    substring('0246813579', 1 + cast(substring({_DIGITS}, -i, 1) AS int), 1),
    substring({_DIGITS}, -i, 1)) AS int))"""

# Valid forms: pattern, and a condition on the match.  The e-mail and IP patterns
# start only where a run of their characters starts, or where the last match
# ended, so that long runs are read once.
VALID = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"forall(split(s.match, '[.]'), p -> coalesce(try_cast(p AS int) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        f"char_length({_DIGITS}) BETWEEN 13 AND 19 AND {_LUHN} % 10 = 0",
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"char_length({_DIGITS}) BETWEEN 9 AND 15",
    ),
}

# Generators of proposals.
LIKELY = {
    "likely_address": (
        r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
        r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++"
    ),
    "likely_phone": r"\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
    "likely_number": r"\(?[0-9](?:[\x20().:/-]{0,3}[0-9]){6,}+",
}

# What stands before data that a text names.
_NAMED = r"(?i)(phone|tel|call|fax|mobile|mail|contact|card|ip)[^a-z]*$"

# Proposals that are no personal data: dates, decimal numbers, numbers too long for a
# phone that are no valid card, unbroken numbers that nothing names as a phone,
# numbers named as something else, and an at sign before a time or price.
OTHER = rf"""
    match rlike '^[0-9]+$' AND NOT before rlike '{_NAMED}' OR
    match rlike '^[(]?((19|20)[0-9]{{2}}[-/. ][01]?[0-9][-/. ][0-3]?[0-9]|[0-3]?[0-9][-/. ][0-3]?[0-9][-/. ](19|20)[0-9]{{2}})(?![0-9])'
    OR match rlike '^[0-9]+[.][0-9]+$'
    OR kind != 'likely_address' AND char_length(regexp_replace(match, '[^0-9]', '')) > 15
    OR kind != 'likely_address' AND before rlike '(?i)(?<![a-z])(part|invoice|model|serial|isbn|sku|version|build|ticket)[^a-z]*$'
    OR kind = 'likely_address' AND match rlike '[@)\\]][0-9. ]+$'
"""

FEATURES = {
    "address": "if(kind = 'likely_address', 1, 0)",
    "length": "char_length(match)",
    "digits": "char_length(regexp_replace(match, '[^0-9]', ''))",
    "groups": "regexp_count(match, '[0-9]+')",
    "longest_group": "array_max(transform(split(match, '[^0-9]+'), g -> char_length(g)))",
    "last_group": "char_length(regexp_extract(match, '([0-9]*)$', 1))",
    "dots": "regexp_count(match, '[.]')",
    "hyphens": "regexp_count(match, '-')",
    "spaces": r"regexp_count(match, '\x20')",
    "brackets": r"regexp_count(match, '[(\\[]')",
    "named": f"if(before rlike '{_NAMED}', 1, 0)",
    "follows_letter": r"if(before rlike '[A-Za-z]$', 1, 0)",
    "starts_line": r"if(before rlike '(^|\\n)$', 1, 0)",
}

# Examples that training uses at most, half of them right, in the order of a hash.
TRAINING_ROWS = 20_000

# Share of right ones that held-out examples must have down to the threshold, in
# each stretch of scores that holds the least number of right ones.
PRECISION = 0.95
LEAST_RIGHT = 20


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, valid, likely)``: valid spans, and proposals with their context."""
    valid = [
        f"""transform(filter({find_spans('text', pattern)}, s -> {condition}),
            s -> struct(s.start, s.end, '{kind}' AS kind))"""
        for kind, (pattern, condition) in VALID.items()
    ]
    likely = [
        f"""transform({find_spans('text', pattern, context=20)}, s -> struct(
            s.start, s.end, '{kind}' AS kind, s.match, s.before))"""
        for kind, pattern in LIKELY.items()
    ]
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        f"concat({', '.join(valid)}) AS valid",
        f"concat({', '.join(likely)}) AS likely",
    )


def proposals(candidates: DataFrame) -> DataFrame:
    """One row for each proposal with its features.

    ``label`` is 1 if it meets a valid span, 0 if it is known to be something else,
    and NULL if it may be either.
    """
    # Both kinds of spans in order of their start: a proposal meets a valid span if one that
    # starts earlier reaches it, or if the next one starts inside it.
    so_far, to_come = (
        Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
        for order in (F.asc("start"), F.desc("start"))
    )
    valid_end, valid_start = (F.when(F.col("match").isNull(), F.col(c)) for c in ("end", "start"))
    return (
        candidates.where("size(likely) > 0")
        .selectExpr(
            "row",
            """inline(concat(likely, transform(valid, v -> struct(
                v.start, v.end, v.kind, cast(NULL AS string) AS match, cast(NULL AS string) AS before))))""",
        )
        .withColumns({
            "reached": F.coalesce(F.max(valid_end).over(so_far) > F.col("start"), F.lit(False)),
            "entered": F.coalesce(F.min(valid_start).over(to_come) < F.col("end"), F.lit(False)),
        })
        .where("match IS NOT NULL")
        .selectExpr(
            "row", "start", "end", "kind", "match",
            f"CASE WHEN reached OR entered THEN 1 WHEN {OTHER} THEN 0 END AS label",
            *(f"cast({feature} AS double) AS f_{name}" for name, feature in FEATURES.items()),
        )
    )


def chosen_proposals(proposed: DataFrame) -> DataFrame | None:
    """The proposals that may be either and pass the calibrated threshold.

    None if the examples are too few to learn from or no threshold is precise
    enough.
    """
    assembler = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    held_out = F.pmod(F.xxhash64("match"), F.lit(3)) == 0
    order = F.xxhash64("match", "row", "start")
    other, right = (
        proposed.where((F.col("label") == label) & ~held_out).orderBy(order).limit(TRAINING_ROWS // 2)
        for label in (0, 1)
    )
    sample = assembler.transform(other.union(right)).select("features", "label").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(sample)
    score = F.round(vector_to_array("probability")[1], 3)
    by_score = (
        model.transform(assembler.transform(proposed.where(F.col("label").isNotNull() & held_out)))
        .groupBy(score.alias("score"))
        .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all"))
        .orderBy(F.desc("score"))
        .collect()
    )
    right = total = 0
    threshold = None
    for at in by_score:
        right, total = right + at.right, total + at["all"]
        if right >= LEAST_RIGHT and right >= PRECISION * total:
            threshold = at.score
            right = total = 0
    if threshold is None:
        return None
    scored = model.transform(assembler.transform(proposed.where("label IS NULL")))
    # Two generators may propose the same place.
    return (
        scored.where(score >= threshold)
        .groupBy("row", "start", "end")
        .agg(F.max("kind").alias("kind"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, valid, spans)`` for every row: the valid spans, and all reported ones.

    A span has its ``start``, ``end`` (exclusive, in code points) and ``kind``, and
    spans are ordered by kind, then start.  NULL texts count as empty, ids may be
    NULL or repeat, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    candidates = find_candidates(docs).checkpoint()
    chosen = chosen_proposals(proposals(candidates).checkpoint())
    if chosen is None:
        return candidates.selectExpr("doc_id", "valid", "valid AS spans")
    added = chosen.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added")
    )
    return candidates.join(added, "row", "left").selectExpr(
        "doc_id",
        "valid",
        """if(added IS NULL, valid,
           concat(valid, transform(added, s -> struct(s.start, s.end, s.kind)))) AS spans""",
    )


def redact(text: str, spans: str) -> str:
    """SQL expression for ``text`` with each reported span replaced by its kind.

    Where spans overlap, the one that starts first is replaced, and of the rest of
    the others nothing is left.
    """
    return f"""aggregate(
        array_sort({spans}), struct('' AS done, 0 AS at),
        (so_far, s) -> struct(
            if(s.end <= so_far.at, so_far.done, concat(so_far.done,
               if(s.start >= so_far.at,
                  concat(substring({text}, so_far.at + 1, s.start - so_far.at), '[', s.kind, ']'), '')
            )) AS done,
            greatest(so_far.at, s.end) AS at),
        so_far -> concat(so_far.done, substring({text}, so_far.at + 1)))"""


def count_and_digest(found: DataFrame) -> DataFrame:
    """Valid spans by kind, a digest of them, and all spans as text."""
    return found.selectExpr(
        "doc_id",
        *(
            f"cast(size(filter(valid, s -> s.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in VALID
        ),
        f"sha2({span_texts('valid')}, 256) AS base_sha256",
        f"{span_texts('spans')} AS spans",
    )
