"""Parsing of free-form label lists into category ids.

Label files hold a list per row, written as JSON (``[3, 12]``) or in Python
style (``['3', '12']``, ``[1, 2,]``, ``[None, True]``).  A list parses to its
sorted distinct integer items:

* integers count as they are; floats are truncated toward zero; booleans are
  1 and 0; strings of an optional sign and digits (white space around allowed)
  count as that number;
* other items (null, ``'2.9'``, ``'x'``, nested lists, objects) are skipped;
* NULL, '', a text that is neither JSON nor a Python-style list, and any
  value that is not a list give ``[]``.

The parse runs in the JVM with Spark's VARIANT functions: the text is read as
JSON, and only when that fails is it rewritten from a Python literal, token by
token, and read again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DIGITS_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Tokens of a Python literal: strings, words, a comma with the closing bracket after
# it, and any other single character.
_TOKENS = (
    r"(?s)'(?:[^'\\]|\\.)*+'|" r'"(?:[^"\\]|\\.)*+"' r"|[A-Za-z_][A-Za-z_0-9]*+|,\s*[\]}]|."
)


def _token_to_json(token: Column) -> Column:
    # A string in single quotes may hold bare double quotes and escaped single ones.
    inner = token.substr(F.lit(2), F.length(token) - 2)
    inner = F.replace(inner, F.lit("\\'"), F.lit("'"))
    inner = F.regexp_replace(inner, r'(?<!\\)"', r'\\"')
    return (
        F.when(token.startswith("'") & (F.length(token) > 1), F.concat(F.lit('"'), inner, F.lit('"')))
        .when(token == "None", "null")
        .when(token == "True", "true")
        .when(token == "False", "false")
        # JSON's own words mean nothing in Python and must not be read as values.
        .when(token.isin("null", "true", "false"), "?")
        .when(token.startswith(",") & (F.length(token) > 1), F.right(token, F.lit(1)))
        .otherwise(token)
    )


def python_literal_to_json(text: Column) -> Column:
    """Rewrite a Python list literal into JSON text.

    Outside strings, None, True and False become null, true and false, and a
    trailing comma before a closing bracket is dropped.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0))
    return F.array_join(F.transform(tokens, _token_to_json), "")


def _whole_json(text: Column) -> Column:
    """The text as one JSON value, or NULL.

    Spark's parser ignores what follows the first value.  Only a single whole
    value is valid both as a field of an object and as an item of an array.
    """
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(item.isNotNull(), F.try_variant_get(field, "$.v", "variant"))


def _item_to_int(item: Column) -> Column:
    kind = F.schema_of_variant(item)
    as_text = F.try_variant_get(item, "$", "string")
    number = F.try_variant_get(item, "$", "double")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(item, "$", "boolean").cast("int"))
        .when(
            kind.isin(*_INTEGER_TYPES),
            F.try_variant_get(item, "$", "bigint").try_cast("int"),
        )
        .when(
            kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
            number.try_cast("int"),
        )
        .when(
            (kind == "STRING") & as_text.rlike(_DIGITS_TEXT),
            F.trim(as_text, F.lit(" \t\n\r\f\u000b")).try_cast("int"),
        )
    )


def parse_labels(c: Column | str) -> Column:
    """Sorted distinct integer category ids of a label list text."""
    text = F.trim(_col(c))
    parsed = F.coalesce(_whole_json(text), _whole_json(python_literal_to_json(text)))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    ids = F.transform(items, _item_to_int)
    is_list = F.schema_of_variant(parsed).startswith("ARRAY")
    cleaned = F.array_sort(F.array_distinct(F.array_compact(ids)))
    return F.when(is_list & items.isNotNull(), cleaned).otherwise(
        F.array().cast("array<int>")
    )
