"""Matching applications to lookups, pending pairs and registry resolution."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from granary.operators.matching import JoinRule, match_any_key
from granary.plans import registry as rg
from granary.schemas import LOOKUP_LOG_SCHEMA

T0 = datetime(2025, 2, 10, 4, 0)


def log_rows(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        old_inn, old_ogrn, res_inn, res_ogrn, status = r
        full.append((i, old_inn, old_ogrn, res_inn, res_ogrn, 0, "[]", status, None, "src", T0))
    return spark.createDataFrame(full, LOOKUP_LOG_SCHEMA)


def test_or_join_rewrite_equals_plain_or_join(spark):
    left = spark.createDataFrame(
        [("1", "A"), ("1", "B"), ("2", None), (None, "C"), ("3", "D"), ("1", "A")],
        "inn string, ogrn string",
    ).withColumn("row", F.monotonically_increasing_id())
    right = spark.createDataFrame(
        [("1", "A", "9", "Z", "ok"), ("x", "y", "1", "C", "ok"), ("q", "w", "2", "D", "bad"),
         ("3", "D", "3", "D", "ok"), (None, None, None, "C", "ok")],
        "o_inn string, o_ogrn string, r_inn string, r_ogrn string, status string",
    ).withColumn("rid", F.monotonically_increasing_id())
    rules = [
        JoinRule([("inn", "o_inn"), ("ogrn", "o_ogrn")]),
        JoinRule([("inn", "r_inn")]),
        JoinRule([("ogrn", "r_ogrn")], F.col("status") == "ok"),
    ]
    rewritten = match_any_key(left, right, rules).select("row", "rid")
    plain = left.join(
        right,
        ((left.inn == right.o_inn) & (left.ogrn == right.o_ogrn))
        | (left.inn == right.r_inn)
        | ((left.ogrn == right.r_ogrn) & (right.status == "ok")),
    ).select("row", "rid")
    assert sorted(map(tuple, rewritten.collect())) == sorted(map(tuple, plain.collect()))
    plan = match_any_key(left, right, rules)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def app_rows(spark, pairs):
    return spark.createDataFrame(
        [(f"req-{i}", inn, ogrn, None, f"f{i}", T0) for i, (inn, ogrn) in enumerate(pairs)],
        "req_num string, inn string, ogrn string, web_site string, record_source string, load_datetime timestamp_ntz",
    )


def test_one_log_row_meeting_every_rule_matches_once(spark):
    apps = app_rows(spark, [("1", "A")])
    log = log_rows(spark, [("1", "A", "1", "A", "success")])
    got = rg.match_applications_to_log(apps, log).collect()
    assert [(r["log_id"], r["first_rule"]) for r in got] == [(1, 1)]


def test_two_log_rows_with_the_resolved_inn_match_twice(spark):
    apps = app_rows(spark, [("1", "A")])
    log = log_rows(spark, [("x", "y", "1", "B", "success"), ("q", "w", "1", "C", "success")])
    got = rg.match_applications_to_log(apps, log).collect()
    assert sorted((r["log_id"], r["first_rule"]) for r in got) == [(1, 2), (2, 2)]


def test_failed_pair_stays_pending_after_success(spark):
    apps = app_rows(spark, [("1", "A"), ("2", "B"), ("3", "C"), (None, None)])
    log = log_rows(
        spark,
        [("1", "A", None, None, "error"), ("1", "A", "1", "A", "success"),
         ("2", "B", "2", "B", "success")],
    )
    pending = {tuple(r) for r in rg.pending_lookups(apps, log).collect()}
    assert pending == {("1", "A"), ("3", "C"), (None, None)}
    unresolved = {tuple(r) for r in rg.pending_lookups(apps, log, skip_resolved=True).collect()}
    assert unresolved == {("3", "C"), (None, None)}


def registry(spark, entries):
    # Made-up registry records for the test.
    rows = [
        (eid, f"ORG {eid}", {"inn": inn, "ogrn": ogrn, "kpp": None, "name": None,
                             "address": None, "state": None})
        for eid, inn, ogrn in entries
    ]
    return spark.createDataFrame(
        rows,
        "entry_id long, value string, data struct<inn:string, ogrn:string, kpp:string,"
        " name:struct<short_with_opf:string, full_with_opf:string>,"
        " address:struct<value:string, data:struct<region_with_type:string>>,"
        " state:struct<status:string>>",
    )


def test_registry_outcomes(spark):
    reg = registry(spark, [(1, "100", "900"), (2, "200", "800"), (3, "200", "800"), (4, "300", "700")])
    failures = spark.createDataFrame(
        [("555", "502 Bad Gateway"), ("666", "timeout"), ("666", "429 Too Many")],
        "query string, message string",
    )
    pairs = spark.createDataFrame(
        [
            ("100", "unknown"),   # OGRN finds nothing, INN has one entry
            ("x", " 800\t"),      # OGRN with two entries
            (None, "555"),        # OGRN fails and INN is missing
            ("666", "555"),       # both fail
            ("300", None),        # only INN
            ("", "  "),           # nothing usable
        ],
        "inn string, ogrn string",
    )
    got = {
        (r["old_inn"], r["old_ogrn"]): r
        for r in rg.resolve_organizations(pairs, reg, failures).collect()
    }
    r = got[("100", "unknown")]
    assert (r["status"], r["resolved_inn"], r["resolved_ogrn"], r["organizations_count"]) == (
        "success", "100", "900", 1)
    assert json.loads(r["response"])[0]["value"] == "ORG 1"
    r = got[("x", " 800\t")]
    assert (r["status"], r["resolved_inn"], r["organizations_count"]) == ("multiple_found", None, 2)
    assert [c["value"] for c in json.loads(r["response"])] == ["ORG 2", "ORG 3"]
    r = got[(None, "555")]
    assert (r["status"], r["organizations_count"], r["response"]) == ("not_found", 0, "[]")
    r = got[("666", "555")]
    assert (r["status"], r["response"], r["error"]) == ("error", None, "429 Too Many")
    assert got[("300", None)]["resolved_ogrn"] == "700"
    assert got[("", "  ")]["status"] == "not_found"


def test_next_batch_orders_nulls_last(spark):
    pending = spark.createDataFrame(
        [("2", "B"), (None, "A"), ("1", None), ("1", "A")], "inn string, ogrn string"
    )
    got = [tuple(r) for r in rg.next_lookup_batch(pending, 3).collect()]
    assert got == [(1, "1", "A"), (2, "1", None), (3, "2", "B")]
