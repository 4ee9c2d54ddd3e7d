"""Drift between loads compared with exact counting over all rows."""

from bisect import bisect_right
from datetime import date

import pytest

from granary import warehouse as w
from granary.jobs.load_drift import compare_loads, store_profiles
from granary.schemas import BUSINESS_COLUMNS


def size(value):
    if isinstance(value, str):
        return len(value)
    return value.toordinal() if isinstance(value, date) else float(value)


def largest_gap(now, earlier):
    if not now or not earlier:
        return None
    now, earlier = sorted(now), sorted(earlier)
    share = lambda sizes, x: bisect_right(sizes, x) / len(sizes)
    return max(abs(share(now, x) - share(earlier, x)) for x in {*now, *earlier})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_are_close_to_exact_figures(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/grant_applications.parquet").distinct().collect()
    loads = {}
    for r in rows:
        loads.setdefault(r.source_file, []).append(r)
    order = sorted(loads, key=lambda f: (max(r.file_time for r in loads[f]), f))
    got = {(r.source_file, r.column_name): r for r in w.monitor_load_drift(spark, path).collect()}
    assert len(got) == len(order) * len(BUSINESS_COLUMNS)
    for column in BUSINESS_COLUMNS:
        earlier = []
        for f in order:
            g, values = got[f, column], [r[column] for r in loads[f]]
            held = [v for v in values if v is not None]
            before = [v for v in earlier if v is not None]
            assert g.row_count == len(values)
            assert g.null_share == pytest.approx(1 - len(held) / len(values))
            if earlier:
                assert g.earlier_null_share == pytest.approx(1 - len(before) / len(earlier))
            else:
                assert g.earlier_null_share is None
            assert g.distinct_values == pytest.approx(len(set(held)), rel=0.05)
            new, known = set(held) - set(before), set(held) | set(before)
            assert abs(g.new_values - len(new)) <= 0.05 * len(known)
            gap = largest_gap([size(v) for v in held], [size(v) for v in before])
            assert g.shift == (gap if gap is None else pytest.approx(gap, abs=0.02))
            earlier += values


def test_later_loads_use_stored_profiles(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/grant_applications.parquet")
    files = [r[0] for r in rows.groupBy("source_file").agg(w.F.max("file_time").alias("t")).orderBy("t").collect()]
    first = rows.where(w.F.col("source_file").isin(files[:2]))
    path = f"{scratch}/profiles"
    store_profiles(first, path)
    assert store_profiles(first, path).count() == 2 * len(BUSINESS_COLUMNS)
    # A planted shift: the third load asks for ten times as much and names no region.
    third = rows.where(w.F.col("source_file") == files[2]).withColumns({
        "money_req_grant": (w.F.col("money_req_grant") * 10).cast("decimal(15,2)"),
        "region": w.F.lit(None).cast("string"),
    })
    found = {
        r.column_name: r
        for r in compare_loads(store_profiles(third, path)).where(w.F.col("source_file") == files[2]).collect()
    }
    assert found["money_req_grant"].shift > 0.5
    assert found["region"].null_share == 1 and found["region"].shift is None
    assert found["name"].shift < 0.3


def test_no_rows(spark, sf001, scratch):
    empty = spark.read.parquet(f"{sf001}/grant_applications.parquet").limit(0)
    assert compare_loads(store_profiles(empty, f"{scratch}/none")).collect() == []
