"""Worked cases of the vault loaders: hubs, links, satellites, multi-active
and effectivity satellites, including replays and late data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from granary.operators import vault

T = [datetime(2025, m, 1) for m in range(1, 8)]
OPEN = datetime(9999, 12, 31, 23, 59, 59)


def stage(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_hub_keeps_earliest_row_and_drops_null_keys(spark):
    s = stage(
        spark,
        [("k1", "A", "f2", T[1]), ("k1", "a", "f1", T[0]), (None, "x", "f1", T[0])],
        "pk string, bk string, record_source string, load_datetime timestamp_ntz",
    )
    rows = vault.load_hub(s, None, "pk", ["bk"]).collect()
    assert [tuple(r) for r in rows] == [("k1", "a", "f1", T[0])]
    # A replay against the stored hub appends nothing.
    stored = vault.load_hub(s, None, "pk", ["bk"])
    assert vault.load_hub(s, stored, "pk", ["bk"]).count() == 0


def test_link_drops_rows_with_a_null_foreign_key(spark):
    s = stage(
        spark,
        [("l1", "a", None, "f", T[0]), ("l1", "a", "b", "f", T[1]), ("l2", "a", "c", "f", T[2])],
        "pk string, fa string, fb string, record_source string, load_datetime timestamp_ntz",
    )
    rows = sorted(tuple(r) for r in vault.load_link(s, None, "pk", ["fa", "fb"]).collect())
    assert rows == [("l1", "a", "b", "f", T[1]), ("l2", "a", "c", "f", T[2])]


SAT_SCHEMA = "pk string, hd string, v string, record_source string, load_datetime timestamp_ntz"


def test_satellite_keeps_changes_only(spark):
    s = stage(
        spark,
        [("k", "A", "a", "f", T[0]), ("k", "A", "a", "f", T[1]), ("k", "B", "b", "f", T[2]),
         ("k", "A", "a", "f", T[3]), (None, "C", "c", "f", T[0])],
        SAT_SCHEMA,
    )
    rows = vault.load_satellite(s, None, "pk", "hd", ["v"]).orderBy("load_datetime").collect()
    assert [r["load_datetime"] for r in rows] == [T[0], T[2], T[3]]


def test_satellite_one_row_per_key_and_time(spark):
    s = stage(
        spark,
        [("k", "B", "x", "f", T[0]), ("k", "A", "y", "f", T[0])],
        SAT_SCHEMA,
    )
    rows = vault.load_satellite(s, None, "pk", "hd", ["v"]).collect()
    assert [(r["hd"], r["v"]) for r in rows] == [("A", "y")]


def test_satellite_ignores_late_rows_and_compares_with_stored(spark):
    stored = stage(spark, [("k", "A", "a", "f", T[3])], SAT_SCHEMA)
    late = stage(spark, [("k", "B", "b", "f", T[1])], SAT_SCHEMA)
    assert vault.load_satellite(late, stored, "pk", "hd", ["v"]).count() == 0
    same = stage(spark, [("k", "A", "a", "f", T[4])], SAT_SCHEMA)
    assert vault.load_satellite(same, stored, "pk", "hd", ["v"]).count() == 0
    changed = stage(spark, [("k", "B", "b", "f", T[4])], SAT_SCHEMA)
    assert vault.load_satellite(changed, stored, "pk", "hd", ["v"]).count() == 1


def test_satellite_loaded_in_parts_equals_one_load(spark):
    rows = [("k", h, h.lower(), "f", T[i]) for i, h in enumerate("AABAB")] + [
        ("j", h, h.lower(), "f", T[i]) for i, h in enumerate("CCDC")
    ]
    whole = vault.load_satellite(stage(spark, rows, SAT_SCHEMA), None, "pk", "hd", ["v"])
    stored = None
    for i in range(5):
        part = stage(spark, [r for r in rows if r[4] == T[i]], SAT_SCHEMA)
        new = vault.load_satellite(part, stored, "pk", "hd", ["v"])
        stored = new if stored is None else stored.unionByName(new)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, whole.collect()))


MSAT_SCHEMA = "pk string, site string, hd string, record_source string, load_datetime timestamp_ntz"


def test_multi_active_rewrites_changed_sets_only(spark):
    runs = [["a"], ["a", "b"], ["a", "b"], ["b"]]
    stored = None
    written = []
    for i, sites in enumerate(runs):
        s = stage(spark, [("k", x, x.upper(), "f", T[i]) for x in sites], MSAT_SCHEMA)
        new = vault.load_multi_active(s, stored, "pk", "site", "hd")
        written.append(new.count())
        stored = new if stored is None else stored.unionByName(new)
    assert written == [1, 2, 0, 1]


LSAT_SCHEMA = (
    "lk string, d string, sec string, record_source string, load_datetime timestamp_ntz"
)


def test_effectivity_opens_each_link_once(spark):
    stored = None
    written = []
    for i, org in enumerate("XYX"):
        s = stage(spark, [(f"r-{org}", "r", org, "f", T[i])], LSAT_SCHEMA)
        new = vault.load_effectivity(s, stored, "lk", "d", "sec")
        written.append([(r["sec"], r["end_date"]) for r in new.collect()])
        stored = new if stored is None else stored.unionByName(new)
    assert written == [[("X", OPEN)], [("Y", OPEN)], []]


def brute_force_effectivity(loads):
    """Apply loads one at a time: loads is a list of (time, {driving key: [links]})."""
    newest = {}
    written = []
    for t, staged in loads:
        for d, links in staged.items():
            for lk in links:
                if newest.get(lk, (None, None))[1] != OPEN:
                    row = (lk, d, lk, t, OPEN, t, "f", t)
                    written.append(row)
                    newest[lk] = (t, OPEN, t)
            for lk, (start, end, _) in list(newest.items()):
                if end == OPEN and lk.startswith(d + "-") and lk not in links:
                    row = (lk, d, lk, start, t, t, "f", t)
                    written.append(row)
                    newest[lk] = (start, t, t)
    return sorted(written)


def test_effectivity_history_matches_load_by_load(spark):
    loads = [
        (T[0], {"r": ["r-X"], "q": ["q-A", "q-B"]}),
        (T[1], {"r": ["r-Y"]}),
        (T[2], {"q": ["q-B"]}),
        (T[3], {"r": ["r-X"], "q": ["q-A"]}),
        (T[4], {"r": ["r-X", "r-Y"]}),
    ]
    rows = [
        (lk, d, lk, "f", t, t)
        for t, staged in loads
        for d, links in staged.items()
        for lk in links
    ]
    s = spark.createDataFrame(
        rows, "lk string, d string, sec string, record_source string, load_datetime timestamp_ntz, load timestamp_ntz"
    )
    got = vault.effectivity_history(s, "lk", "d", "sec", "load")
    assert sorted(map(tuple, got.collect())) == brute_force_effectivity(loads)


def test_effectivity_history_close_and_reopen(spark):
    rows = [(f"r-{o}", "r", o, "f", T[i], T[i]) for i, o in enumerate("XYX")]
    s = spark.createDataFrame(
        rows, "lk string, d string, sec string, record_source string, load_datetime timestamp_ntz, load timestamp_ntz"
    )
    got = (
        vault.effectivity_history(s, "lk", "d", "sec", "load")
        .orderBy("load_datetime", "end_date")
        .select("sec", "start_date", "end_date")
        .collect()
    )
    assert [tuple(r) for r in got] == [
        ("X", T[0], OPEN),
        ("X", T[0], T[1]),
        ("Y", T[1], OPEN),
        ("Y", T[1], T[2]),
        ("X", T[2], OPEN),
    ]


@pytest.mark.parametrize("few", [0, 100])
def test_rereading_gives_the_same_versions_and_moves_few_payloads(spark, monkeypatch, few):
    monkeypatch.setattr(vault, "FEW_VERSIONS", few)
    rows = [("k", "A", "a", "f", T[0]), ("k", "A", " a", "g", T[0]), ("k", "A", "a", "f", T[1]), ("k", "B", None, "f", T[2]),
            ("k", "B", None, "f", T[2]), ("k", "A", "a", "f", None), ("l", "C", "c", "f", T[1]), (None, "C", "c", "f", T[0])]
    s = stage(spark, rows, SAT_SCHEMA)
    stored = stage(spark, [("l", "B", "b", "f", T[0])], SAT_SCHEMA)
    for target in (None, stored):
        short, long = (vault.load_satellite(s, target, "pk", "hd", ["v"], reread=x) for x in (False, True))
        assert short.columns == long.columns
        assert sorted(map(str, short.collect())) == sorted(map(str, long.collect()))
    if few:
        again = vault.load_satellite(s, stored, "pk", "hd", ["v"], reread=True)
        plan = again._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
