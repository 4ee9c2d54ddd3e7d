"""Worked cases of the cleansing view and the audience fact."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from granary.functions.hashing import hash_key
from granary.plans import labels as lb
from granary.plans import marts as mt
from granary.plans.applications import v_pres_grants
from granary.plans.project_history import project_satellite_history
from granary.schemas import BUSINESS_COLUMNS, RAW_APPLICATIONS_SCHEMA

T1, T2 = datetime(2025, 1, 3), datetime(2025, 2, 3)


def apps_frame(spark, rows):
    base = {c: None for c in BUSINESS_COLUMNS}
    full = [{**base, **r} for r in rows]
    cols = [f.name for f in RAW_APPLICATIONS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], RAW_APPLICATIONS_SCHEMA)


def test_view_splits_the_amount_and_carries_the_requested_one(spark):
    apps = apps_frame(spark, [
        {"req_num": "A", "winner": None, "money_req_grant": Decimal("1000.00"),
         "record_source": "f1", "load_datetime": T1},
        {"req_num": "A", "winner": True, "money_req_grant": Decimal("800.00"),
         "record_source": "f2", "load_datetime": T2},
        {"req_num": "B", "winner": True, "money_req_grant": Decimal("800.00"),
         "record_source": "f2", "load_datetime": T2},
        {"req_num": "C", "winner": False, "money_req_grant": Decimal("50.00"),
         "direction": "Sport  —  x — долгосрочный проект",
         "record_source": "f2", "load_datetime": T2},
    ])
    view = v_pres_grants(apps, project_satellite_history(apps))
    got = {
        (r["req_num"], r["load_datetime"]): (r["money_req_grant"], r["money_granted"], r["direction"], r["is_long_term_project"])
        for r in view.collect()
    }
    assert got[("A", T1)][:2] == (Decimal("1000.00"), None)
    assert got[("A", T2)][:2] == (Decimal("1000.00"), Decimal("800.00"))
    assert got[("B", T2)][:2] == (None, Decimal("800.00"))
    assert got[("C", T2)] == (Decimal("50.00"), None, "Sport — x", True)


CATEGORIES = "category_id long, category_name string, category_description string, keywords string"


def test_audience_fact_cases(spark):
    # Made-up label rows: a listed text without categories, one with three.
    labels = spark.createDataFrame(
        [(1, "без категорий", "[]"), (2, "три категории", "[1, 2, 3, 99]")],
        "target_group_id long, target_groups string, labels string",
    )
    categories = spark.createDataFrame([(i, f"c{i}", None, "") for i in range(1, 4)], CATEGORIES)
    keys = {r: spark.range(1).select(hash_key(F.lit(r))).first()[0] for r in "XYZ"}
    fact = spark.createDataFrame(
        [(keys[r], None, None, None, None, date(2025, 1, 1), None, None,
          Decimal("100.00"), Decimal("0.05"), Decimal("100.02"), None, True, Decimal("100.00"))
         for r in "XYZ"],
        "hub_grant_request_hk string, hub_organization_hk string, hub_region_hk string,"
        " hub_contest_hk string, hub_direction_hk string, implem_start date, implem_end date,"
        " date_req date, money_req_grant decimal(15,2), cofunding decimal(15,2),"
        " total_money decimal(15,2), rate decimal(5,2), winner boolean, money_granted decimal(15,2)",
    )
    texts = spark.createDataFrame(
        [(keys["X"], "без категорий", T1), (keys["Y"], "три категории", T1), (keys["Z"], "нет в списке", T1)],
        "hub_grant_request_hk string, target_groups string, load_datetime timestamp_ntz",
    )
    got = mt.fact_grant_request_audience(fact, texts, lb.text_categories(labels, categories)).collect()
    by_request = {}
    for r in got:
        by_request.setdefault(r["hub_grant_request_hk"], []).append(r)
    assert keys["Z"] not in by_request
    (others,) = by_request[keys["X"]]
    assert (others["audience_category_id"], others["allocation_weight"]) == (-1000, Decimal("1"))
    assert others["money_req_grant_allocated"] == Decimal("100.00")
    three = sorted(by_request[keys["Y"]], key=lambda r: r["audience_category_id"])
    assert [r["audience_category_id"] for r in three] == [1, 2, 3]
    assert {r["money_req_grant_allocated"] for r in three} == {Decimal("33.33")}
    assert {r["cofunding_allocated"] for r in three} == {Decimal("0.02")}
    assert {r["total_money_allocated"] for r in three} == {Decimal("33.34")}
