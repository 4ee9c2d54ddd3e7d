"""Keeping each application's applicant up to date, load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.vault import load_closing_effectivity
from granary.sources.sinks import sink_append, stored_table

LINK_HK = "link_grant_request_organization_hk"
LOAD = "_load"


def apply_load(stage: DataFrame, path: str) -> None:
    """Append the periods that one load opens and closes to the table at ``path``."""
    added = load_closing_effectivity(
        stage, stored_table(stage.sparkSession, path),
        LINK_HK, "hub_grant_request_hk", "org_with_role_key", LOAD,
    )
    sink_append(added, path)


def apply_loads(stage_by_load: DataFrame, path: str) -> DataFrame:
    """Apply every load of the registry stage in order and return the stored periods."""
    loads = stage_by_load.select(LOAD).distinct().orderBy(LOAD).collect()
    for row in loads:
        when, source = row[LOAD]
        one = stage_by_load.where((F.col(f"{LOAD}.t") == F.lit(when)) & (F.col(f"{LOAD}.s") == source))
        apply_load(one, path)
    if not loads:
        apply_load(stage_by_load, path)
    return stored_table(stage_by_load.sparkSession, path)
