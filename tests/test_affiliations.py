"""Groups of affiliated applicants compared with a plain union of sets."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from granary import warehouse as w
from granary.plans.affiliations import affiliated_applicants

KEY = "hub_organization_hk"


def plain_groups(names, organizations, sites):
    """Groups of two or more: organisation to the members of its group."""
    marks = defaultdict(set)
    for key, site in sites:
        for part in re.split(r"[\s,;]+", site.lower()):
            part = re.sub("^https?://", "", part)
            part = part.removeprefix("www.").rstrip("/")
            if part:
                marks[part].add(key)
    for key, address in organizations:
        parts = tuple((p or "").upper().strip(" ") for p in address)
        if all(parts):
            marks[parts].add(key)
    group = {key: {key} for key in names}
    for members in marks.values():
        joined = set().union(*(group[m] for m in members))
        for m in joined:
            group[m] = joined
    return {key: members for key, members in group.items() if len(members) > 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_equal_a_union_of_sets(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    newest = {}
    for r in sorted(w.sat_organization(spark, path).collect(), key=lambda r: r.load_datetime):
        newest[r[KEY]] = r
    hub = {r[KEY] for r in w.hub_organization(spark, path).collect()}
    expected = plain_groups(
        hub,
        [(k, (r.region, r.city_or_settlement, r.street, r.house)) for k, r in newest.items()],
        [(r[KEY], r.web_site) for r in w.msat_web_site(spark, path).collect()],
    )
    money = {r[KEY]: r.money_granted for r in w.applicant_portfolio(spark, path).collect()}
    got = w.group_affiliated_applicants(spark, path).collect()
    assert len(got) == len(expected)
    for r in got:
        members = expected[r[KEY]]
        assert (r.group_key, r.group_size) == (min(members), len(members))
        assert r.company_name == newest[r[KEY]].company_name
        assert r.money_granted == money.get(r[KEY], 0)
        assert r.group_money_granted == sum(money.get(m, 0) for m in members)


def test_chains_and_forms_of_a_site(spark):
    hub = spark.createDataFrame([(k,) for k in "abcdefg"], f"{KEY} string")
    address = ("Obl", "Town", " Main st ", "house 1")
    satellite = spark.createDataFrame(
        [("c", "C", *address), ("d", "D", *(p.upper() for p in address)), ("e", "E", "Obl", "Town", None, "1"),
         ("f", "F", "Obl", "Town", None, "1"), ("g", "G", "Obl", "Town", "", "1")],
        f"{KEY} string, company_name string, region string, city_or_settlement string, street string, house string",
    ).selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS load_datetime")
    sites = spark.createDataFrame(
        [("a", "HTTPS://www.One.example/;two.example"), ("b", "one.example"), ("c", "x.example, http://two.example//"),
         ("e", "http://"), ("f", " , www. "), ("g", "one.example/page")],
        f"{KEY} string, web_site string",
    )
    money = spark.createDataFrame([("a", Decimal(5)), ("d", Decimal(2))], f"{KEY} string, money_granted decimal(25,2)")
    got = affiliated_applicants(hub, satellite, sites, money).collect()
    assert {(r[KEY], r.group_key, r.group_size, r.group_money_granted) for r in got} == {
        (k, "a", 4, Decimal(7)) for k in "abcd"
    }
    assert len(got) == 4
