"""Reports compared with plain counting over the collected models."""

import re
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from statistics import median

import pytest

from granary import warehouse as w
from granary.jobs.applicants import apply_loads


@pytest.fixture(scope="module")
def rows(spark, sf001):
    """Collected rows of a model, by name."""
    found = {}

    def of(name):
        if name not in found:
            found[name] = getattr(w, name)(spark, sf001).collect()
        return found[name]

    return of


def newest(rows, until=None):
    """Newest row of each application, loaded by the end of the day ``until``."""
    found = {}
    for r in rows:
        if until is None or r.load_datetime.date() <= until:
            held = found.get(r.hub_grant_request_hk)
            if held is None or r.load_datetime > held.load_datetime:
                found[r.hub_grant_request_hk] = r
    return found


def test_grant_results_hold_every_subtotal(spark, sf001, rows):
    requested = newest(rows("sat_grant_request_project"))
    themes = {r.raw_direction: r.direction for r in rows("clean_directions")}
    groups = defaultdict(list)
    for r in rows("current_applications"):
        values = ((r.contest, r.year), themes[r.direction], r.region and r.region.replace("ё", "е"))
        for chosen in product([True, False], repeat=3):
            key = chosen + tuple(v if c else None for v, c in zip(values, chosen))
            groups[key].append(r)
    got = w.grant_results_report(spark, sf001).collect()
    assert len(got) == len(groups)
    for g in got:
        key = (g.by_round, g.by_theme, g.by_region, (g.contest, g.year) if g.by_round else None, g.direction, g.region)
        members = groups[key]
        won = [r.money_req_grant for r in members if r.winner]
        decided = sum(r.winner is not None for r in members)
        asked = [requested[r.hub_grant_request_hk].money_req_grant for r in members if r.hub_grant_request_hk in requested]
        assert (g.applications, g.decided, g.winners) == (len(members), decided, len(won))
        assert g.success_rate == (len(won) / decided if decided else None)
        assert g.money_requested == sum(m or 0 for m in asked)
        assert g.money_granted == sum(m or 0 for m in won)
        amounts = [m for m in won if m is not None]
        assert g.median_granted == (pytest.approx(float(median(amounts))) if amounts else None)


def test_status_shows_only_what_was_known(spark, sf001, rows):
    got = defaultdict(dict)
    for r in w.application_status_by_month(spark, sf001).collect():
        assert r.hub_grant_request_hk not in got[r.month_end]
        got[r.month_end][r.hub_grant_request_hk] = r
    assert len(got) >= 10
    for month_end, found in got.items():
        project = newest(rows("sat_grant_request_project"), month_end)
        result = newest(rows("sat_grant_request_result"), month_end)
        known = {r.hub_grant_request_hk for r in rows("hub_grant_request") if r.load_datetime.date() <= month_end}
        assert found.keys() == known
        for key, r in found.items():
            p, s = project.get(key), result.get(key)
            assert (r.date_req, r.money_req_grant, r.total_money) == (p and p.date_req, p and p.money_req_grant, p and p.total_money)
            assert (r.winner, r.rate, r.money_granted) == (s and s.winner, s and s.rate, s and s.money_granted)


def test_reconciliation_names_each_miscounted_budget(spark, sf001, rows):
    own = {k: r.total_money or 0 for k, r in newest(rows("sat_grant_request_project")).items()}
    fact, audience, n = defaultdict(Decimal), defaultdict(Decimal), defaultdict(int)
    for r in rows("fact_grant_request"):
        fact[r.hub_grant_request_hk] += r.total_money or 0
        n[r.hub_grant_request_hk] += 1
    for r in rows("fact_grant_request_audience"):
        audience[r.hub_grant_request_hk] += r.total_money_allocated or 0
    wrong = {
        r.hub_grant_request_hk for r in rows("hub_grant_request")
        if not own.get(r.hub_grant_request_hk, 0) == fact[r.hub_grant_request_hk] == audience[r.hub_grant_request_hk]
    }
    got = w.reconcile_facts(spark, sf001).collect()
    assert {r.hub_grant_request_hk for r in got} == wrong and len(got) == len(wrong)
    for r in got:
        key = r.hub_grant_request_hk
        assert (r.own_total, r.fact_total, r.audience_total, r.fact_rows) == (own.get(key, 0), fact[key], audience[key], n[key])
        assert r.rounding_gap == r.audience_total - r.fact_total * r.label_rows
        assert abs(r.rounding_gap) < 1


def test_label_files_and_audience_funding(spark, sf001, rows):
    files = spark.read.parquet(f"{sf001}/label_files.parquet").collect()
    known = {r.category_id for r in spark.read.parquet(f"{sf001}/audience_categories.parquet").collect()}
    report = w.load_audience_labels(spark, sf001).collect()
    assert [r.source_file for r in report] == sorted({f.source_file for f in files})
    for r in report:
        lines = [f for f in files if f.source_file == r.source_file]
        ids = [f.target_group_id for f in lines if f.target_group_id is not None]
        assert r.input_rows == len(lines)
        assert r.repeated_ids == len({i for i in ids if ids.count(i) > 1})
        assert r.accepted == (not r.unknown_categories and not r.repeated_ids and len(ids) in (0, len(lines)))
        assert r.target_group_rows == (len(lines) if r.accepted else 0)

    # The last accepted file decides how money is split.
    last = [r.source_file for r in report if r.accepted][-1]
    texts = defaultdict(list)
    for f in files:
        if f.source_file == last:
            texts[f.target_groups or ""].append({int(x) for x in re.findall(r"\d+", f.labels or "")} & known)
    project, result = newest(rows("sat_grant_request_project")), newest(rows("sat_grant_request_result"))
    asked, members = defaultdict(Decimal), defaultdict(set)
    for key, r in newest(rows("sat_grant_request_large_attr")).items():
        p = project.get(key)
        for categories in texts.get(r.target_groups, [{None}]):
            for category in categories or {-1000}:
                group = (p and p.date_req and p.date_req.year, category)
                share = ((p and p.money_req_grant) or 0) / Decimal(max(1, len(categories)))
                asked[group] += Decimal(share).quantize(Decimal("0.01"), ROUND_HALF_UP)
                members[group].add(key)
    got = {(r.request_year, r.audience_category_id): r for r in w.publish_audience_funding(spark, sf001).collect()}
    assert got.keys() == members.keys()
    for group, r in got.items():
        assert r.applications == len(members[group])
        assert r.winners == sum(bool(result.get(k) and result[k].winner) for k in members[group])
        assert abs(r.money_requested - asked[group]) <= Decimal("0.01") * r.applications


def test_applicants_are_recovered_by_name_and_address(spark, sf001, rows):
    plain = lambda t: " ".join((t or "").upper().translate(str.maketrans("«»„“”", '"""""')).split())
    successes = {r.id for r in spark.read.parquet(f"{sf001}/lookup_log.parquet").collect() if r.status == "success"}
    resolved = {(r.inn, r.ogrn) for r in rows("match_applications_to_log") if r.log_id in successes}
    records = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/registry_entries.parquet").collect():
        for name in (r.data.name.short_with_opf, r.data.name.full_with_opf):
            records[plain(name), plain(r.data.address.value)].add((r.data.inn, r.data.ogrn))
    expected = {}
    for r in spark.read.parquet(f"{sf001}/grant_applications.parquet").collect():
        if (r.inn, r.ogrn) not in resolved:
            found = records.get((plain(r.org), plain(r.address)), set()) if plain(r.org) and plain(r.address) else set()
            expected[r.org, r.address, r.inn, r.ogrn] = {inn for inn, _ in found if inn}
    got = w.recover_unresolved_applicants(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        inns = expected[r.org, r.address, r.inn, r.ogrn]
        assert r.candidates == len(inns)
        assert r.recovered_inn == (min(inns) if len(inns) == 1 else None)
    assert any(r.recovered_inn for r in got)


@pytest.fixture(scope="module")
def periods(spark, sf001):
    stage = w.GrantWarehouse(spark, sf001).stg_registry_by_load().checkpoint()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/periods"
    return stage, path, apply_loads(stage, path).collect()


def test_links_closed_load_by_load_equal_the_whole_history(spark, sf001, rows, periods):
    stage, path, stored = periods
    plain = lambda found: Counter((r.link_grant_request_organization_hk, r.start_date, r.end_date, r.load_datetime) for r in found)
    assert plain(stored) == plain(rows("lsat_grant_request_organization_closing"))
    assert apply_loads(stage, path).count() == len(stored)


def test_portfolio_counts_an_application_for_its_present_applicant(spark, sf001, rows, periods):
    stage = periods[0].select("_load", "hub_grant_request_hk", "hub_organization_hk").collect()
    stage = [r for r in stage if r.hub_organization_hk and r.hub_grant_request_hk]
    last = {}
    for r in stage:
        last[r.hub_grant_request_hk] = max(last.get(r.hub_grant_request_hk, r._load), r._load)
    now, ever = defaultdict(set), defaultdict(set)
    for r in stage:
        ever[r.hub_organization_hk].add(r.hub_grant_request_hk)
        if r._load == last[r.hub_grant_request_hk]:
            now[r.hub_organization_hk].add(r.hub_grant_request_hk)
    project, result = newest(rows("sat_grant_request_project")), newest(rows("sat_grant_request_result"))
    got = {r.hub_organization_hk: r for r in w.applicant_portfolio(spark, sf001).collect()}
    assert got.keys() == ever.keys()
    for key, r in got.items():
        assert (r.applications, r.lost_applications) == (len(now[key]), len(ever[key] - now[key]))
        assert r.winners == sum(bool(result[k].winner) for k in now[key] if k in result)
        assert r.money_requested == sum(project[k].money_req_grant or 0 for k in now[key] if k in project)
