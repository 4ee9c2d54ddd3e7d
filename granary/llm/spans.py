"""Places of pattern matches in texts, as SQL expressions.

Spark returns the matches of a pattern but not where they are.  Splitting a text
at the same pattern gives what lies between them, and the lengths of both give
the places.
"""

from __future__ import annotations

SPAN_TYPE = "array<struct<start:int,end:int,match:string,part:string,before:string>>"

# Matches that are put together at a time.  Every step copies what it has gathered, so one
# pass over very many matches would take time by their square.
_BLOCK = 256


def find_spans(text: str, pattern: str, group: int = 0, context: int = 0) -> str:
    """All matches of ``pattern`` in the SQL expression ``text``, in order.

    Each is ``(start, end, match, part, before)``.  Places are in code points, with the end
    exclusive; ``part`` is the given group of the match, and ``before`` holds up to
    ``context`` characters that stand before it.  Texts that hold no match cost one search.
    """
    quoted = "r'" + pattern.replace("'", "\\x27") + "'"
    seen = "concat(so_far.tail, next.`0`)"
    before = f"right({seen}, {context})" if context else "''"
    tail = f"right(concat({seen}, coalesce(next.`1`, '')), {context})" if context else "''"
    return f"""if(NOT {text} rlike {quoted}, cast(array() AS {SPAN_TYPE}), aggregate(
        transform(
            array(arrays_zip(
                split({text}, {quoted}),
                regexp_extract_all({text}, {quoted}, 0),
                regexp_extract_all({text}, {quoted}, {group}))),
            pieces -> transform(
                sequence(0, (size(pieces) - 1) div {_BLOCK}),
                b -> slice(pieces, cast(b * {_BLOCK} + 1 AS int), {_BLOCK})))[0],
        struct(0 AS at, '' AS tail, cast(array() AS {SPAN_TYPE}) AS found),
        (done, block) -> aggregate(
            block,
            struct(done.at AS at, done.tail AS tail, cast(array() AS {SPAN_TYPE}) AS found),
            (so_far, next) -> struct(
                so_far.at + char_length(next.`0`) + coalesce(char_length(next.`1`), 0) AS at,
                {tail} AS tail,
                if(next.`1` IS NULL, so_far.found, array_append(so_far.found, struct(
                    so_far.at + char_length(next.`0`) AS start,
                    so_far.at + char_length(next.`0`) + char_length(next.`1`) AS end,
                    next.`1` AS match, next.`2` AS part, {before} AS before))) AS found),
            so_far -> struct(
                so_far.at AS at, so_far.tail AS tail, concat(done.found, so_far.found) AS found)),
        done -> done.found))"""


def span_texts(spans: str) -> str:
    """Comma-joined ``kind:start:end`` of an array of structs with these fields."""
    return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
