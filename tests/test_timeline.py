"""The application timeline compared with looking up the state at every change."""

from collections import defaultdict
from datetime import datetime

import pytest

from granary import warehouse as w
from granary.operators.periods import look_up_over_time, to_periods
from granary.schemas import BUSINESS_COLUMNS

END = datetime(9999, 12, 31, 23, 59, 59)
PROJECT = ["implem_start", "implem_end", "money_req_grant", "total_money"]
RESULT = ["winner", "rate", "money_granted"]


def known_by(rows, at, columns):
    past = [r for r in rows if r.load_datetime <= at]
    if not past:
        return (None,) * len(columns)
    newest = max(past, key=lambda r: r.load_datetime)
    return tuple(newest[c] for c in columns)


def matches(inn, ogrn, log):
    both = inn is not None and ogrn is not None and (inn, ogrn) == (log.old_inn, log.old_ogrn)
    by_ogrn = ogrn is not None and ogrn == log.resolved_ogrn and log.status == "success"
    return both or inn is not None and inn == log.resolved_inn or by_ogrn


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_equals_a_look_up_at_every_change(spark, data_root, folder):
    path = f"{data_root}/{folder}"

    def by(key, df):
        found = defaultdict(list)
        for r in df.collect():
            found[r[key]].append(r)
        return found

    request, organization = "hub_grant_request_hk", "hub_organization_hk"
    projects = by(request, w.sat_grant_request_project(spark, path))
    results = by(request, w.sat_grant_request_result(spark, path))
    names = by(organization, w.sat_organization(spark, path))
    keys = {r.inn: r[organization] for r in w.hub_organization(spark, path).collect()}
    applications = spark.read.parquet(f"{path}/grant_applications.parquet")
    log = spark.read.parquet(f"{path}/lookup_log.parquet").drop("response").collect()
    versions = by(request, applications.withColumn(request, w.hash_key("req_num")))
    versions.pop(None, None)
    null_first = lambda r: [(r[c] is not None, r[c]) if r[c] is not None else (False,) for c in BUSINESS_COLUMNS]
    by_pair = {}

    def applicant(rows, at):
        last = max(r.file_time for r in rows if r.file_time <= at)
        row = min((r for r in rows if r.file_time == last), key=null_first)
        pair = row.inn, row.ogrn
        if pair not in by_pair:
            by_pair[pair] = [m for m in log if m.resolved_inn is not None and matches(*pair, m)]
        inn = min((m.resolved_inn for m in by_pair[pair] if m.load_datetime <= at), default=None)
        from_hub = keys.get(inn) or next((k for i, k in keys.items() if inn and i.strip().upper() == inn.strip().upper()), None)
        return (inn, *known_by(names.get(from_hub, []), at, ["company_name"]))

    expected = set()
    for key, rows in versions.items():
        first = min(r.file_time for r in rows)
        times = {r.file_time for r in rows} | {r.load_datetime for r in projects[key] + results[key]}
        for r in rows:
            applicant(rows, r.file_time)
            for m in by_pair.get((r.inn, r.ogrn), []):
                times.add(m.load_datetime)
                times |= {n.load_datetime for n in names.get(keys.get(m.resolved_inn), [])}
        states = []
        for at in sorted(t for t in times if t >= first):
            state = known_by(projects[key], at, PROJECT) + known_by(results[key], at, RESULT) + applicant(rows, at)
            if not states or states[-1][1] != state:
                states.append((at, state))
        ends = [at for at, _ in states[1:]] + [END]
        expected |= {(key, at, end, *state) for (at, state), end in zip(states, ends)}
    got = [tuple(r) for r in w.application_timeline(spark, path).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_look_up_cuts_periods_where_values_change(spark):
    rows = lambda data, schema: spark.createDataFrame(data, schema).withColumn(
        "valid_from", w.F.col("valid_from").cast("timestamp_ntz")
    )
    periods = to_periods(
        rows([("a", "2024-01-01", "k"), ("a", "2024-02-01", "k"), ("a", "2024-03-01", None), ("b", "2024-01-05", "x")],
             "id string, valid_from string, k string"),
        ["id"], ["k"],
    )
    assert periods.count() == 3
    history = rows(
        [("k", "2024-01-10", 1), ("k", "2024-02-10", 1), ("k", "2024-02-20", None), ("k", "2024-03-01", 2)],
        "k string, valid_from string, v int",
    )
    got = {
        (r.id, r.valid_from.strftime("%m-%d"), r.valid_to.strftime("%m-%d"), r.v)
        for r in look_up_over_time(periods, history, ["k"], ["v"]).collect()
    }
    assert got == {
        ("a", "01-01", "01-10", None), ("a", "01-10", "02-20", 1), ("a", "02-20", "03-01", None),
        ("a", "03-01", "12-31", None), ("b", "01-05", "12-31", None),
    }
