"""The project satellite's feedback loop against a load-by-load simulation.

Histories are generated with mixed loads (a request with winner and
non-winner rows in the same file), which the closed form settles with its
fixed-point rounds.
"""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal

from granary.plans.applications import PROJECT_PAYLOAD
from granary.plans.project_history import project_satellite_history
from granary.schemas import BUSINESS_COLUMNS, RAW_APPLICATIONS_SCHEMA

LOADS = [datetime(2025, m, 3) for m in range(1, 9)]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        s = "TRUE" if v else "FALSE"
    elif isinstance(v, date):
        s = v.isoformat()
    else:
        s = str(v)
    s = s.strip(" ").upper()
    return s or None


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def key(req_num):
    n = norm(req_num)
    return md5(n) if n else None


def hashdiff(values):
    return md5("||".join(norm(values[c]) or "^^" for c in sorted(values)))


def order_key(values):
    return tuple((values[c] is not None, values[c]) for c in values)


def simulate(rows):
    """Apply loads one at a time; rows are dicts of application columns."""
    newest_money, newest_hd, written = {}, {}, []
    for t in sorted({r["load_datetime"] for r in rows}):
        by_key = {}
        for r in rows:
            k = key(r["req_num"])
            if r["load_datetime"] == t and k is not None:
                by_key.setdefault(k, []).append(r)
        for k, group in by_key.items():
            candidates = []
            for r in group:
                money = newest_money.get(k) if r["winner"] is True else r["money_req_grant"]
                values = {
                    "name": r["name"], "pj_geo": r["pj_geo"], "implem_start": r["implem_start"],
                    "implem_end": r["implem_end"], "money_req_grant": money,
                    "cofunding": r["cofunding"], "total_money": r["total_money"],
                    "is_long_term_project": None, "date_req": r["date_req"], "link": r["link"],
                }
                hd = hashdiff(values)
                candidates.append(((hd,) + order_key({**values, "src": r["record_source"]}), hd, values, r))
            _, hd, values, r = min(candidates, key=lambda c: c[0])
            if newest_hd.get(k) != hd:
                written.append((k, hd, *[values[c] for c in PROJECT_PAYLOAD], r["record_source"], t))
                newest_hd[k] = hd
                newest_money[k] = values["money_req_grant"]
    return sorted(written, key=repr)


def random_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(12):
        req = f"R-{i}"
        for t in LOADS:
            for copy in range(rnd.choice([0, 1, 1, 2])):
                row = {c: None for c in BUSINESS_COLUMNS}
                row.update(
                    req_num=rnd.choice([req, " " + req, req.lower()]),
                    name=rnd.choice(["p", "P", "q"]),
                    winner=rnd.choice([True, False, None]),
                    money_req_grant=Decimal(rnd.choice([100, 200, 300])) + Decimal("0.50"),
                    date_req=date(2025, 1, 1 + copy),
                    record_source=f"file-{t.month}",
                    load_datetime=t,
                )
                rows.append(row)
    return rows


def as_frame(spark, rows):
    cols = [f.name for f in RAW_APPLICATIONS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_APPLICATIONS_SCHEMA)


def test_history_matches_simulation_with_mixed_loads(spark):
    for seed in range(3):
        rows = random_rows(seed)
        got = project_satellite_history(as_frame(spark, rows).dropDuplicates())
        got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
        assert got_rows == simulate(rows), seed


def test_first_seen_winner_has_no_requested_amount(spark):
    base = {c: None for c in BUSINESS_COLUMNS}
    rows = [
        {**base, "req_num": "A", "winner": True, "money_req_grant": Decimal("800.00"),
         "record_source": "f1", "load_datetime": LOADS[0]},
        {**base, "req_num": "B", "winner": None, "money_req_grant": Decimal("1000.00"),
         "record_source": "f1", "load_datetime": LOADS[0]},
        {**base, "req_num": "B", "winner": True, "money_req_grant": Decimal("800.00"),
         "record_source": "f2", "load_datetime": LOADS[1]},
    ]
    got = {
        (r["hub_grant_request_hk"], r["load_datetime"]): r["money_req_grant"]
        for r in project_satellite_history(as_frame(spark, rows)).collect()
    }
    assert got[(key("A"), LOADS[0])] is None
    assert got[(key("B"), LOADS[0])] == Decimal("1000.00")
    assert (key("B"), LOADS[1]) not in got
