"""Physical plans: no nested-loop joins or Python evaluation, pruned scans,
and results that do not depend on the number of shuffle partitions."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from granary import warehouse
from granary.plans.keywords import category_keywords
from granary.sources.tables import read_table

SQL_DIR = Path(warehouse.__file__).parent / "plans" / "sql"
MODELS = sorted(p.stem for p in SQL_DIR.glob("*.sql")) + ["predict_audience_categories"]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_no_nested_loops_or_python(spark, sf001, name):
    plan = physical_plan(getattr(warehouse, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def application_scans(df) -> list[set[str]]:
    """Columns read by each scan of the snapshot table."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\][^\n]*", plan)
    columns = [{re.sub(r"#\d+L?", "", c) for c in s.split(",")} for s in scans]
    return [c for c in columns if "file_time" in c or "req_num" in c]


def test_hub_scan_reads_only_needed_columns(spark, sf001):
    assert application_scans(warehouse.hub_region(spark, sf001)) == [{"file_time", "oktmo", "source_file"}]


@pytest.mark.parametrize(
    "name",
    ["hub_organization", "link_grant_request_organization", "sat_organization", "msat_web_site",
     "lsat_grant_request_organization", "dim_organization"],
)
def test_organization_side_reads_short_columns_only(spark, sf001, name):
    scans = application_scans(getattr(warehouse, name)(spark, sf001))
    assert scans
    assert set().union(*scans) <= {"req_num", "inn", "ogrn", "web_site", "source_file", "file_time"}


@pytest.mark.parametrize("name", ["fact_grant_request", "fact_grant_request_audience"])
def test_facts_scan_the_applications_once_or_twice(spark, sf001, name):
    """The first scan is written once and read by all parts."""
    scans = application_scans(getattr(warehouse, name)(spark, sf001))
    assert len(scans) <= 1


@pytest.mark.parametrize(
    "name",
    ["sat_grant_request_project", "lsat_grant_request_organization_closing", "msat_web_site",
     "fact_grant_request_audience", "assign_label_ids"],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    results = []
    for partitions in ["1", "7"]:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            df = getattr(warehouse, name)(spark, sf001)
            results.append(Counter(tuple(r) for r in df.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_words_of_labelled_texts_do_not_carry_the_texts(spark, sf001):
    """A join by text would hold every text once for each of its words."""
    labels, categories = (read_table(spark, sf001, t) for t in ("audience_labels", "audience_categories"))
    plan = physical_plan(category_keywords(labels, categories))
    assert "Join [category_id" in plan and "Join [text" not in plan
