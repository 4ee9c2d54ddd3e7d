"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once for each document.  The ledger stores what was
measured and one bit for each rule that the document fails.  A policy is a
named set of rules; applying one, or asking what each of its rules
contributes, needs only the bits and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each rule and the condition under which a document fails it.  A rule's place
# gives its bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "upper_case": "10 * n_upper > 3 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "words_without_letters": "5 * n_letterless > n_words",
    "exclamation_marks": "5 * n_exclamations > n_words",
    "long_words": "word_chars > 30 * n_words",
}

# The rules that each version of the policy enforces.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "full": list(RULES),
}


def policy_bits(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every text; each step reads columns of the one before.

    Words are separated by ASCII white space, lines by line feeds, and only
    lines with a word count.  ``n_repeat_words`` counts the words that lie in
    a window of three words found more than once in the text: equal windows
    have equal hashes, so after sorting by hash they are neighbours.
    """
    return (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "doc_id",
            r"filter(split(text, r'[\x20\x09-\x0D]+'), w -> w != '') AS words",
            r"filter(split(text, '\n'), l -> l rlike r'[^\x20\x09-\x0D]') AS lines",
            "regexp_count(text, '[#*$%&|<>]') AS n_symbols",
            r"regexp_count(text, r'\p{Lu}') AS n_upper",
            "regexp_count(text, '!') AS n_exclamations",
            r"regexp_count(text, r'(?<!\S)[^\p{L}\s]++(?!\S)') AS n_letterless",
        )
        .selectExpr(
            "*",
            """if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
               i -> xxhash64(words[i], words[i + 1], words[i + 2]))) AS windows""",
        )
        .selectExpr(
            "*",
            """if(size(array_distinct(windows)) = size(windows), array(),
               sort_array(transform(windows, (h, i) -> struct(h, i)))) AS sorted""",
        )
        .selectExpr(
            "*",
            """if(size(sorted) = 0, array(), sort_array(array_distinct(flatten(zip_with(
               slice(sorted, 1, size(sorted) - 1), slice(sorted, 2, size(sorted) - 1),
               (a, b) -> if(a.h = b.h, array(a.i, b.i), array())))))) AS repeated""",
        )
        .selectExpr(
            "doc_id",
            "cast(size(words) AS long) AS n_words",
            "cast(char_length(array_join(words, '')) AS long) AS word_chars",
            "cast(n_symbols AS long) AS n_symbols",
            "cast(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
            """if(size(repeated) = 0, 0L, aggregate(zip_with(
               slice(repeated, 1, size(repeated) - 1), slice(repeated, 2, size(repeated) - 1),
               (a, b) -> least(3, b - a)), 3L, (total, n) -> total + n)) AS n_repeat_words""",
            "cast(size(lines) AS long) AS n_lines",
            "cast(n_upper AS long) AS n_upper",
            "cast(n_exclamations AS long) AS n_exclamations",
            "cast(n_letterless AS long) AS n_letterless",
        )
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the bits of all failed rules, by document.

    One row for each row of ``docs``; a NULL text counts as empty, ids may be
    NULL or repeat, and other columns are ignored.
    """
    bits = " + ".join(
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values())
    )
    return measure(docs).selectExpr("*", f"{bits} AS failed")


def passes(failed: Column, policy: str) -> Column:
    """Whether a document fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(entries: DataFrame) -> DataFrame:
    """What each rule of each policy contributes, from the ledger alone.

    ``n_failed`` documents fail the rule, and ``n_only`` of them would be kept
    if the policy dropped it.  Documents are first counted by their bits, which
    leaves at most one row for each combination of rules.
    """
    names = list(RULES)
    cases = F.array(
        *(
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(rule).alias("rule"),
                F.lit(1 << names.index(rule)).cast("long").alias("bit"),
                F.lit(policy_bits(policy)).cast("long").alias("enforced"),
            )
            for policy, rules in POLICIES.items()
            for rule in rules
        )
    )
    return (
        entries.groupBy("failed")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("failed", "n", F.inline(cases))
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.expr("if(failed & bit != 0, n, 0L)")).alias("n_failed"),
            F.sum(F.expr("if(failed & enforced = bit, n, 0L)")).alias("n_only"),
        )
    )
