"""Property: a satellite loaded at once, loaded load by load, and a plain
Python model of the loading rule agree on random histories."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.operators import vault

SCHEMA = "pk string, hd string, v string, record_source string, load_datetime timestamp_ntz"
T0 = datetime(2025, 1, 1)

history = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5), st.sampled_from("ABC")),
    min_size=1,
    max_size=25,
)


def model(rows):
    """Per key and time the lowest hashdiff; keep it when it differs from the previous one."""
    best = {}
    for pk, t, hd in rows:
        best[(pk, t)] = min(best.get((pk, t), hd), hd)
    kept, last = [], {}
    for (pk, t), hd in sorted(best.items()):
        if last.get(pk) != hd:
            kept.append((pk, hd, t))
            last[pk] = hd
    return sorted(kept)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history)
def test_satellite_loading_agrees(spark, rows):
    frame = lambda part: spark.createDataFrame(
        [(pk, hd, hd.lower(), "f", T0 + timedelta(days=t)) for pk, t, hd in part], SCHEMA
    )
    at_once = vault.load_satellite(frame(rows), None, "pk", "hd", ["v"])
    stored = None
    for t in sorted({t for _, t, _ in rows}):
        new = vault.load_satellite(frame([r for r in rows if r[1] == t]), stored, "pk", "hd", ["v"])
        stored = new if stored is None else stored.unionByName(new)
    as_tuples = lambda df: sorted(
        (r["pk"], r["hd"], (r["load_datetime"] - T0).days) for r in df.collect()
    )
    assert as_tuples(at_once) == model(rows)
    assert as_tuples(stored) == model(rows)


loads_strategy = st.lists(
    st.dictionaries(
        st.sampled_from(["r", "q", "p"]),
        st.lists(st.sampled_from("XYZ"), min_size=1, max_size=3, unique=True),
        min_size=1,
        max_size=3,
    ),
    min_size=1,
    max_size=6,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(loads_strategy)
def test_effectivity_history_agrees_with_load_by_load(spark, staged_loads):
    from tests.test_vault import brute_force_effectivity

    loads = [
        (T0 + timedelta(days=i), {d: [f"{d}-{o}" for o in orgs] for d, orgs in staged.items()})
        for i, staged in enumerate(staged_loads)
    ]
    rows = [(lk, d, lk, "f", t, t) for t, staged in loads for d, links in staged.items() for lk in links]
    s = spark.createDataFrame(
        rows,
        "lk string, d string, sec string, record_source string,"
        " load_datetime timestamp_ntz, load timestamp_ntz",
    )
    got = vault.effectivity_history(s, "lk", "d", "sec", "load")
    assert sorted(map(tuple, got.collect())) == brute_force_effectivity(loads)
