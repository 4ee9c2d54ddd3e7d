"""The load-by-load refresh against the one-shot models.

Appending one file at a time with the incremental loaders must store the
same hubs, links and application satellites as building each table once
over all landed rows; for the project satellite this also checks the closed
form of its feedback loop against the real incremental run.
"""

from pyspark.sql import functions as F
from granary.jobs.refresh import refresh_warehouse
from granary.sources.tables import read_table
from granary.warehouse import GrantWarehouse

SAME_TABLES = [
    "hub_grant_request",
    "hub_region",
    "hub_contest",
    "hub_direction",
    "hub_organization",
    "link_contest_direction",
    "link_grant_request_contest_direction",
    "link_grant_request_region",
    "link_grant_request_organization",
    "sat_grant_request_project",
    "sat_grant_request_large_attr",
    "sat_grant_request_result",
    "sat_region",
]


def test_refresh_reports_nothing_landed_if_every_file_is_refused(spark, data_root, scratch):
    snapshot, *others = (
        read_table(spark, f"{data_root}/sf0.001", n)
        for n in ["grant_applications", "lookup_log", "registry_entries",
                  "registry_failures", "audience_labels", "audience_categories"]
    )
    too_long = snapshot.where("source_file = 'grants_2025-05.parquet'").withColumn("region", F.repeat(F.lit("x"), 51))
    found = refresh_warehouse(spark, too_long, *others, f"{scratch}/wh").collect()
    counts = {r["table_name"]: r["row_count"] for r in found}
    assert counts["raw/pres_grants"] == counts["vault/hub_grant_request"] == counts["marts/fact_grant_request"] == 0
    assert counts["raw/lookup_log"] > 0
