"""The payment plan compared with exact fractions, grant by grant."""

import calendar
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from granary import warehouse as w
from granary.plans.payments import grant_payments


def newest(rows):
    found = {}
    for r in rows:
        held = found.get(r.hub_grant_request_hk)
        if held is None or r.load_datetime > held.load_datetime:
            found[r.hub_grant_request_hk] = r
    return found


def months_of(start, end):
    """First day of each month with the days of the period in it."""
    if not start or not end or end < start:
        return {None: 1}
    found, at = {}, start.replace(day=1)
    while at <= end:
        last = at.replace(day=calendar.monthrange(at.year, at.month)[1])
        found[at] = (min(last, end) - max(at, start)).days + 1
        at = date(at.year + at.month // 12, at.month % 12 + 1, 1)
    return found


def plain_plan(grants):
    """``grants`` are (money, start, end, category ids)."""
    plan = defaultdict(lambda: [0, 0])
    for money, start, end, categories in grants:
        months = months_of(start, end)
        cents, parts = abs(int(money * 100)), sum(months.values()) * len(categories)
        exact = {(m, c): Fraction(cents * days, parts) for m, days in months.items() for c in categories}
        paid = {cell: int(share) for cell, share in exact.items()}
        order = sorted(exact, key=lambda cell: (paid[cell] - exact[cell], cell[0] or date.min, cell[1]))
        for cell in order[: cents - sum(paid.values())]:
            paid[cell] += 1
        assert sum(paid.values()) == cents
        for cell, share in paid.items():
            plan[cell][0] += 1
            plan[cell][1] += share if money > 0 else -share
    return {cell: (n, Decimal(cents) / 100) for cell, (n, cents) in plan.items()}


def as_dict(df):
    rows = df.collect()
    found = {(r.payment_month, r.audience_category_id): (r.grants, r.money) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_equals_exact_fractions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    collected = lambda name: getattr(w, name)(spark, path).collect()
    projects = newest(collected("sat_grant_request_project"))
    texts = newest(collected("sat_grant_request_large_attr"))
    known = {r.category_id for r in spark.read.parquet(f"{path}/audience_categories.parquet").collect()}
    categories = defaultdict(set)
    labels = w.lb.text_categories(
        spark.read.parquet(f"{path}/audience_labels.parquet"),
        spark.read.parquet(f"{path}/audience_categories.parquet"),
    )
    for r in labels.collect():
        categories[r.target_groups] |= {r.audience_category_id} & known
    grants = []
    for key, r in newest(collected("sat_grant_request_result")).items():
        if r.winner and r.money_granted is not None:
            project, text = projects.get(key), texts.get(key)
            ids = categories.get(text.target_groups if text else None) or {-1000}
            grants.append((r.money_granted, project and project.implem_start, project and project.implem_end, ids))
    assert grants
    assert as_dict(w.plan_grant_payments(spark, path)) == plain_plan(grants)


def test_left_over_cents_and_unusual_periods(spark):
    periods = [
        ("a", "0.05", date(2023, 1, 31), date(2023, 3, 1)),
        ("b", "-100.01", date(2023, 12, 15), date(2024, 2, 29)),
        ("c", "7.77", date(2023, 5, 2), date(2023, 5, 1)),
        ("d", "0.00", None, date(2023, 5, 1)),
        ("e", "9999999999999.99", date(2020, 1, 1), date(2029, 12, 31)),
    ]
    project = spark.createDataFrame(
        [(k, s, e) for k, _, s, e in periods], "hub_grant_request_hk string, implem_start date, implem_end date"
    )
    result = spark.createDataFrame(
        [(k, True, Decimal(m)) for k, m, _, _ in periods] + [("f", False, Decimal(5)), ("g", True, None)],
        "hub_grant_request_hk string, winner boolean, money_granted decimal(15,2)",
    )
    texts = spark.createDataFrame(
        [(k, "t") for k in "abce"] + [("d", None)], "hub_grant_request_hk string, target_groups string"
    )
    loaded = lambda df: df.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS load_datetime")
    labels = spark.createDataFrame(
        [("t", 3), ("t", 1), ("t", 1), ("t", 7), ("t", -1000)], "target_groups string, audience_category_id int"
    )
    got = grant_payments(loaded(project), loaded(result), loaded(texts), labels)
    expected = [(Decimal(m), s, e, {-1000} if k == "d" else {1, 3, 7}) for k, m, s, e in periods]
    assert as_dict(got) == plain_plan(expected)
