"""Secrets in texts, with weak candidates confirmed by their counterparts.

Labelled secrets, access key ids and long hexadecimal strings are reported
wherever they stand.  A credential also has parts that mean little alone: a user
or client id, an unlabelled random string, an address.  Such a part is reported
only if its scope holds a part that completes it.  A scope is the block of lines
around a part, such as a section of a configuration file, and whatever stands close
to it.  Parts and scopes are joined by one sweep over each text in order of place, so
no pairs are formed however many parts a block holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.config import checkpoint_root
from granary.llm.spans import find_spans, span_texts

# Kinds that are always reported: pattern, group to measure, its least length,
# and the part of a credential that the match is.
STRONG = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]\x20*[\x22']?([A-Za-z0-9+/_.=-]+)",
        2, 12, "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, "identity"),
    "hex": (r"[0-9a-f]{16,}", 0, 16, "secret"),
}

# Kinds that need a counterpart: pattern and part.
WEAK = {
    "identifier": (
        r"(?i)\b(?:client|account|user|tenant|access_?key)_?(?:id|name)?[\x22']?\x20*[:=]\x20*[\x22']?[A-Za-z0-9@._-]{4,}+",
        "identity",
    ),
    "random": (
        r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])"
        r"[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])",
        "secret",
    ),
    "endpoint": (r"[a-z][a-z0-9+.-]{1,15}://[^\s\x22'<>]++", "endpoint"),
}

# Parts that lie at most so many characters apart belong together.
REACH = 200

# What parts blocks of lines: an empty line, or a line too long for a configuration file.
BREAK = rf"(?<![^\n])(?:[\x20\t\r]*+\n|[^\n]{{{REACH + 1},}}+)"


def _tagged(kind: str, rank: int, part: str, spans: str) -> str:
    return (
        f"transform({spans}, s -> struct(s.start AS start, {rank} AS rank, s.end AS end,"
        f" '{kind}' AS kind, '{part}' AS part))"
    )


def find_parts(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, strong, weak, breaks)``: both kinds of parts, each ordered by place,
    and what parts the text into blocks, where that matters."""
    strong = [
        _tagged(
            kind, rank, part,
            f"filter({find_spans('text', pattern, group)}, s -> char_length(s.part) >= {least})",
        )
        for rank, (kind, (pattern, group, least, part)) in enumerate(STRONG.items())
    ]
    weak = [
        _tagged(kind, rank, part, find_spans("text", pattern))
        for rank, (kind, (pattern, part)) in enumerate(WEAK.items(), len(STRONG))
    ]
    breaks = _tagged("break", -1, "break", find_spans("text", BREAK))
    return (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "text",
            f"sort_array(concat({', '.join(strong)})) AS strong",
            f"sort_array(concat({', '.join(weak)})) AS weak",
        )
        .selectExpr(
            "row", "doc_id", "strong", "weak",
            f"if(size(weak) > 0 AND size(strong) + size(weak) > 1, {breaks}, array()) AS breaks",
        )
    )


def confirmed_parts(parts: DataFrame) -> DataFrame:
    """``(row, found)``: the weak parts of each row that have a counterpart in scope.

    A secret needs an identity or an endpoint, and these need a secret.
    """
    place = ["start", "rank", "end"]
    so_far, to_come = (
        Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        for order in (place, [F.desc(c) for c in place])
    )
    is_break, is_secret = F.col("part") == "break", F.col("part") == "secret"
    is_other = ~is_break & ~is_secret
    # A long line is no block: what stands on it has only its surroundings as scope.
    in_long_line = F.coalesce(F.max(F.when(is_break, F.col("end"))).over(so_far) > F.col("start"), F.lit(False))
    placed = (
        parts.where("size(weak) > 0 AND size(strong) + size(weak) > 1")
        .selectExpr("row", "inline(concat(strong, weak, breaks))")
        .withColumns({"block": F.count_if(is_break).over(so_far), "in_long_line": in_long_line})
    )
    block = Window.partitionBy("row", "block", "in_long_line")

    def in_scope(wanted: Column) -> Column:
        last_end = F.max(F.when(wanted, F.col("end"))).over(so_far)
        next_start = F.min(F.when(wanted, F.col("start"))).over(to_come)
        near = (last_end >= F.col("start") - REACH) | (next_start <= F.col("end") + REACH)
        same_block = ~F.col("in_long_line") & F.max(wanted).over(block)
        return F.coalesce(near, F.lit(False)) | same_block

    return (
        placed.withColumns({"by_secret": in_scope(is_secret), "by_other": in_scope(is_other)})
        .where(F.col("rank") >= len(STRONG))
        .where("if(part = 'secret', by_other, by_secret)")
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "rank", "end", "kind", "part")).alias("found"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, strong, spans)`` for every row: the strong spans, and all reported ones.

    A span has its ``start``, ``end`` (exclusive, in code points), ``kind`` and
    ``part``, and spans are ordered by start.  NULL texts count as empty, ids may be
    NULL or repeat, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    parts = find_parts(docs).checkpoint()
    return parts.join(confirmed_parts(parts), "row", "left").selectExpr(
        "doc_id",
        "strong",
        "if(found IS NULL, strong, sort_array(concat(strong, found))) AS spans",
    )


def count_and_digest(found: DataFrame) -> DataFrame:
    """Spans by kind, a digest of the strong spans, and all spans as text."""
    return found.selectExpr(
        "doc_id",
        *(
            f"cast(size(filter(strong, s -> s.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in STRONG
        ),
        f"sha2({span_texts('strong')}, 256) AS base_sha256",
        f"{span_texts('spans')} AS spans",
    )
