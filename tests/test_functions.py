"""Worked cases of the column functions."""

from decimal import Decimal

from pyspark.sql import functions as F

from granary.functions import (
    clean_direction,
    clean_identifier,
    flag_long_term,
    hash_composite_key,
    hash_diff,
    hash_key,
    parse_labels,
    reply_fields,
)
from granary.operators.allocation import allocate_measures, allocation_weight


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_hash_key_normalises_case_and_spaces(spark):
    assert one(spark, hash_key(F.lit(" req-1 "))) == "1c95e0b09368dedd1b5332c70aac62bd"
    assert one(spark, hash_key(F.lit("ёж"))) == "4e5759b3399e5608376c78e23a795d76"
    assert one(spark, hash_key(F.lit(""))) is None
    assert one(spark, hash_key(F.lit(None).cast("string"))) is None


def test_composite_key(spark):
    first = F.lit("first")
    year = F.lit(2024).cast("bigint")
    none = F.lit(None).cast("string")
    assert one(spark, hash_composite_key([first, year])) == "53e4e8061ff75db97a3f07d20c624b1b"
    assert one(spark, hash_composite_key([first, none])) == "d96c6dd47641aec64476812f5f8d76bd"
    assert one(spark, hash_composite_key([none, none])) is None


def test_hash_diff_sorts_by_name_and_is_never_null(spark):
    diff = hash_diff(
        {
            "winner": F.lit(True),
            "rate": F.lit("75.5").cast("decimal(5,2)"),
            "money_granted": F.lit(800).cast("decimal(15,2)"),
        }
    )
    assert one(spark, diff) == "9f26bc62b10e7ea7aa2f60effa6b07e6"
    nulls = hash_diff({c: F.lit(None).cast("string") for c in "abc"})
    assert one(spark, nulls) == "3c92e664b39d90428dbc94975b5dda58"
    lower = hash_diff({"a": F.lit(" Site.example ")})
    upper = hash_diff({"a": F.lit("SITE.EXAMPLE")})
    assert one(spark, lower) == one(spark, upper)


def test_direction_cleaning_and_flag(spark):
    rows = [
        ("Sport — долгосрочный проект", "Sport", True),
        ("Sport - долгосрочный проект", "Sport - долгосрочный проект", True),
        ("Arts  and\tcrafts \n", "Arts and crafts", False),
        (None, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    got = df.select(clean_direction("d"), flag_long_term("d")).collect()
    assert [tuple(r) for r in got] == [(r[1], r[2]) for r in rows]


def test_identifier_cleaning(spark):
    df = spark.createDataFrame(
        [(" \t7701\n",), ("  ",), (None,), ("1" * 301,), ("77 01",)], "s string"
    )
    got = [r[0] for r in df.select(clean_identifier("s")).collect()]
    assert got == ["7701", None, None, None, "77 01"]


def test_label_lists(spark):
    cases = {
        "[3,1,3]": [1, 3],
        "['2', '5']": [2, 5],
        "[1,2,]": [1, 2],
        '[4,"x",null,2.9,true]': [1, 2, 4],
        "[None, True, False]": [0, 1],
        '[" 7 ", "-2", [5], {"a": 1}]': [-2, 7],
        "7": [],
        "(1, 2)": [],
        '{"a": 1}': [],
        '["2.9"]': [],
        "": [],
        "[]": [],
        "not a list": [],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "labels string")
    got = {r[0]: r[1] for r in df.select("labels", parse_labels("labels")).collect()}
    assert got.pop(None) == []
    assert got == cases


def test_reply_fields(spark):
    # A made-up registry reply for the test.
    reply = (
        '[{"value": "X", "data": {"name": {"short_with_opf": null, "full_with_opf": "FULL"},'
        ' "address": {"data": {"region_with_type": "R", "city_type_full": null,'
        ' "settlement_type_full": "village", "city_with_type": null,'
        ' "settlement_with_type": "v Y", "street_with_type": "st Z",'
        ' "house_type": null, "house": "7"}}}}]'
    )
    df = spark.createDataFrame([(reply,), ("[]",), (None,)], "r string")
    fields = reply_fields("r")
    got = df.select(*[c.alias(n) for n, c in fields.items()]).collect()
    assert tuple(got[0]) == ("FULL", "R", "village", "v Y", "st Z", "7")
    assert tuple(got[1]) == (None, None, None, None, None, "")
    assert tuple(got[2]) == (None, None, None, None, None, "")


def test_allocation_rounds_each_share(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), 3), (Decimal("0.05"), 2), (Decimal("100.02"), 12), (Decimal("5.00"), 0)],
        "m decimal(15,2), n long",
    ).withColumn("w", allocation_weight("n"))
    got = allocate_measures(df, ["m"], "w").select("m_allocated", "w").collect()
    assert [r[0] for r in got] == [
        Decimal("33.33"),
        Decimal("0.03"),
        Decimal("8.33"),
        Decimal("5.00"),
    ]
    assert got[0][1] == Decimal("0.33333333333333333333")
    assert got[3][1] == Decimal("1")
