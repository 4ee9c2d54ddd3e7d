"""Application rows, the cleansing view and the application stage.

``application_rows`` is the landed form of snapshot rows: exact repeats
inside one file count once, and each row is stamped with its file as
``record_source`` and the file's arrival time as ``load_datetime``.  A load is
one file; loads are ordered by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.cleansing import clean_direction, flag_long_term, split_amount
from granary.functions.hashing import hash_key
from granary.operators.picks import latest_per_key
from granary.operators.vault import stage
from granary.schemas import BUSINESS_COLUMNS

LDTS = "load_datetime"
SRC = "record_source"
REQUEST_HK = "hub_grant_request_hk"

PROJECT_PAYLOAD = [
    "name",
    "pj_geo",
    "implem_start",
    "implem_end",
    "money_req_grant",
    "cofunding",
    "total_money",
    "is_long_term_project",
    "date_req",
    "link",
]
LARGE_ATTR_PAYLOAD = ["description", "goal", "tasks", "target_groups", "soc_signif"]
RESULT_PAYLOAD = ["winner", "rate", "money_granted"]
REGION_PAYLOAD = ["region", "okato", "level"]

VIEW_COLUMNS = [*BUSINESS_COLUMNS, SRC, LDTS, "is_long_term_project", "money_granted"]


def application_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows deduplicated within each file and stamped with audit columns."""
    return (
        snapshot.select(*BUSINESS_COLUMNS, "source_file", "file_time")
        .dropDuplicates()
        .select(
            *BUSINESS_COLUMNS,
            F.col("source_file").alias(SRC),
            F.col("file_time").cast("timestamp_ntz").alias(LDTS),
        )
    )


def stamped_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with audit columns, repeats kept.

    For consumers whose result does not depend on repeated rows (every
    vault loader picks a minimum per key, builds a distinct set or keeps the
    earliest row), this avoids shuffling whole rows only to drop repeats.
    """
    return snapshot.select(
        *BUSINESS_COLUMNS,
        F.col("source_file").alias(SRC),
        F.col("file_time").cast("timestamp_ntz").alias(LDTS),
    )


def application_projection(snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the application rows, repeats inside one file counted once.

    Equal to ``application_rows(snapshot).select(columns)``, but the
    deduplication shuffles a SHA-256 fingerprint of the whole row and the
    projected columns only, not the long texts.  ``columns`` may name the
    audit columns ``record_source`` and ``load_datetime``.
    """
    whole_row = F.struct(*BUSINESS_COLUMNS, "source_file", "file_time")
    audit = {SRC: F.col("source_file"), LDTS: F.col("file_time").cast("timestamp_ntz")}
    return (
        snapshot.select(
            F.sha2(F.to_json(whole_row), 256).alias("_row"),
            *[audit.get(c, F.col(c)).alias(c) for c in columns],
        )
        .distinct()
        .drop("_row")
    )


def carried_requested_amount(
    apps: DataFrame, project_sat: DataFrame | None
) -> DataFrame | None:
    """Requested amount each application had before the last load.

    The newest project-satellite row per request key stored before the last
    load of ``apps``.  ``None`` when there is no satellite yet.
    """
    if project_sat is None:
        return None
    last_load = apps.agg(F.max(LDTS)).scalar()
    before = project_sat.where(F.col(LDTS) < last_load)
    return latest_per_key(before, [REQUEST_HK], LDTS, [], ["money_req_grant"]) \
        .withColumnRenamed("money_req_grant", "_carried")


def v_pres_grants(apps: DataFrame, project_sat: DataFrame | None) -> DataFrame:
    """Cleansed application view as it stands at the last load.

    Direction is cleaned and flagged; the single amount is split into
    requested and granted.  A winner's requested amount is carried from the
    project satellite (its newest row before the last load), so an
    application first seen as a winner has none.
    """
    carried = carried_requested_amount(apps, project_sat)
    rows = apps.withColumn("_hk", hash_key("req_num"))
    if carried is None:
        rows = rows.withColumn("_carried", F.lit(None).cast("decimal(15,2)"))
    else:
        rows = rows.join(
            carried.withColumnRenamed(REQUEST_HK, "_hk"), "_hk", "left"
        )
    requested, granted = split_amount("money_req_grant", "winner", "_carried")
    replaced = {
        "direction": clean_direction("direction"),
        "money_req_grant": requested,
    }
    return rows.select(
        *[replaced.get(c, F.col(c)).alias(c) for c in BUSINESS_COLUMNS],
        SRC,
        LDTS,
        flag_long_term("direction").alias("is_long_term_project"),
        granted.alias("money_granted"),
    )


# Hash keys of the application stage: business-key columns in declared order.
STAGE_KEYS = {
    "hub_grant_request_hk": ["req_num"],
    "hub_organization_hk": ["inn"],
    "hub_region_hk": ["oktmo"],
    "hub_contest_hk": ["contest", "year"],
    "hub_direction_hk": ["direction"],
    "link_contest_direction_hk": ["contest", "year", "direction"],
    "link_grant_request_contest_direction_hk": ["req_num", "contest", "year", "direction"],
    "link_grant_request_region_hk": ["req_num", "oktmo"],
}
# Hashdiffs of the application stage: the payload of each satellite.
STAGE_HASHDIFFS = {
    "grant_request_project_hashdiff": PROJECT_PAYLOAD,
    "grant_request_large_attr_hashdiff": LARGE_ATTR_PAYLOAD,
    "grant_request_result_hashdiff": RESULT_PAYLOAD,
    "region_hashdiff": REGION_PAYLOAD,
}


def stg_pres_grants(view: DataFrame) -> DataFrame:
    """Application stage: the view plus five hub keys, three link keys and
    four hashdiffs, computed in one projection."""
    return stage(view.select(*VIEW_COLUMNS), keys=STAGE_KEYS, hashdiffs=STAGE_HASHDIFFS)


def stage_without_texts(view: DataFrame) -> DataFrame:
    """The application stage minus the long texts and their hashdiff.

    So joins and files of the stage carry short columns only; ``stage_texts`` has the rest.
    """
    return stg_pres_grants(view).drop(*LARGE_ATTR_PAYLOAD, "grant_request_large_attr_hashdiff")


def stage_texts(apps: DataFrame) -> DataFrame:
    """What the long-text satellite reads of the application stage."""
    name = "grant_request_large_attr_hashdiff"
    return stage(
        apps.select("req_num", *LARGE_ATTR_PAYLOAD, SRC, LDTS),
        keys={REQUEST_HK: STAGE_KEYS[REQUEST_HK]},
        hashdiffs={name: STAGE_HASHDIFFS[name]},
    )


def stage_without_carry(apps: DataFrame) -> DataFrame:
    """The application stage minus the carried requested amount.

    Hubs, links and the region, long-text and result satellites never read
    ``money_req_grant`` or the project hashdiff, so they are built from this
    stage, which does not depend on the project satellite's history.
    """
    view = v_pres_grants(apps, None).drop("money_req_grant")
    hashdiffs = {
        n: cols for n, cols in STAGE_HASHDIFFS.items() if n != "grant_request_project_hashdiff"
    }
    return stage(view, keys=STAGE_KEYS, hashdiffs=hashdiffs)
