"""Property: label-list parsing agrees with a plain Python model of the rule:
read the text as JSON, else as a Python literal, else []; items follow int()."""

import ast
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.functions.labels import parse_labels

DIGITS = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def model(text):
    if text is None:
        return []
    t = text.strip()
    for read in (json.loads, ast.literal_eval):
        try:
            value = read(t)
            break
        except (ValueError, SyntaxError):
            continue
    else:
        return []
    if not isinstance(value, list):
        return []
    out = set()
    for item in value:
        if isinstance(item, bool) or isinstance(item, int):
            out.add(int(item))
        elif isinstance(item, float):
            out.add(int(item))
        elif isinstance(item, str) and DIGITS.match(item):
            out.add(int(item))
    return sorted(out)


json_item = st.one_of(
    st.integers(-50, 50).map(str),
    st.floats(-50, 50, allow_nan=False).map(lambda f: f"{f:.1f}"),
    st.sampled_from(["true", "false", "null", "[1, 2]", '{"a": 1}']),
    st.from_regex(r"[+-]?[0-9]{1,3}|x|2\.9| 7 ", fullmatch=True).map(json.dumps),
)
python_item = st.one_of(
    st.integers(-50, 50).map(str),
    st.sampled_from(["True", "False", "None", "[3]", "2.9", "-1.5"]),
    st.from_regex(r"[+-]?[0-9]{1,3}|x| 7 ", fullmatch=True).map(lambda s: f"'{s}'"),
)


def listing(items):
    return st.tuples(st.lists(items, max_size=6), st.booleans()).map(
        lambda p: "[" + ", ".join(p[0]) + ("," if p[1] and p[0] else "") + "]"
    )


texts = st.lists(
    st.one_of(listing(json_item), listing(python_item), st.sampled_from(["", "7", "(1, 2)", "[", None, "[1]]", "[1]}", "[1] 2", "[None, null]"])),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parse_agrees_with_python_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "labels string")
    got = [r[0] for r in df.select(parse_labels("labels")).collect()]
    assert got == [model(v) for v in values]


def test_texts_with_a_known_reading(spark):
    expected = {
        "[3,1,3]": [1, 3], "['2', '5']": [2, 5], "[1,2,]": [1, 2], '[4,"x",null,2.9,true]': [1, 2, 4],
        """["it's", 1,]""": [1], "[True,]": [1], "[true,]": [], "[1],[2]": [], "[1, 2] foo": [], "7": [],
        "(1, 2)": [], '{"a": 1}': [], '["2.9"]': [], """['say "3"', ', ]', '4', 5, ]""": [4, 5],
        """['None', "True", None]""": [], """['it\\'s', 6]""": [6],
    }
    df = spark.createDataFrame([(t,) for t in expected], "labels string")
    got = {r[0]: r[1] for r in df.select("labels", parse_labels("labels")).collect()}
    assert got == expected
