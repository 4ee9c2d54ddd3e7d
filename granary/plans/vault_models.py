"""Hubs, links and satellites of the grant vault, built from the stages.

Each function takes a stage and the stored table (``None`` for the first
load) and returns the rows to append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from granary.operators import vault
from granary.plans.applications import (
    LARGE_ATTR_PAYLOAD,
    REGION_PAYLOAD,
    RESULT_PAYLOAD,
)
from granary.plans.registry import ORGANIZATION_PAYLOAD


def hub_grant_request(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Applications by request number."""
    return vault.load_hub(stg, target, "hub_grant_request_hk", ["req_num"])


def hub_organization(stg_org: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Organisations by resolved INN (not the submitted one)."""
    return vault.load_hub(stg_org, target, "hub_organization_hk", ["inn"])


def hub_region(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Regions by territory code."""
    return vault.load_hub(stg, target, "hub_region_hk", ["oktmo"])


def hub_contest(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Funding rounds by round name and year."""
    return vault.load_hub(stg, target, "hub_contest_hk", ["contest", "year"])


def hub_direction(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Project themes by cleaned direction."""
    return vault.load_hub(stg, target, "hub_direction_hk", ["direction"])


def link_contest_direction(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Rounds and themes."""
    return vault.load_link(
        stg, target, "link_contest_direction_hk", ["hub_contest_hk", "hub_direction_hk"]
    )


def link_grant_request_contest_direction(
    stg: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """Applications, rounds and themes."""
    return vault.load_link(
        stg,
        target,
        "link_grant_request_contest_direction_hk",
        ["hub_grant_request_hk", "hub_contest_hk", "hub_direction_hk"],
    )


def link_grant_request_region(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Applications and regions."""
    return vault.load_link(
        stg, target, "link_grant_request_region_hk", ["hub_grant_request_hk", "hub_region_hk"]
    )


def link_grant_request_organization(
    stg_org: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """Applications and their resolved applicant organisations, with role."""
    return vault.load_link(
        stg_org,
        target,
        "link_grant_request_organization_hk",
        ["hub_grant_request_hk", "hub_organization_hk"],
        extra=["role_code"],
    )


def sat_region(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Region name, administrative code and level."""
    return vault.load_satellite(
        stg, target, "hub_region_hk", "region_hashdiff", REGION_PAYLOAD
    )


def sat_grant_request_large_attr(
    stg: DataFrame, target: DataFrame | None = None, reread: bool = True
) -> DataFrame:
    """Long texts of an application.

    A stored stage is best read twice, so that only new texts are moved.
    """
    return vault.load_satellite(
        stg,
        target,
        "hub_grant_request_hk",
        "grant_request_large_attr_hashdiff",
        LARGE_ATTR_PAYLOAD,
        reread=reread,
    )


def sat_grant_request_result(stg: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Outcome, score and granted amount (all outcomes, not only winners)."""
    return vault.load_satellite(
        stg,
        target,
        "hub_grant_request_hk",
        "grant_request_result_hashdiff",
        RESULT_PAYLOAD,
    )


def sat_organization(stg_org: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Registration number, name and address of an organisation."""
    return vault.load_satellite(
        stg_org,
        target,
        "hub_organization_hk",
        "organization_hashdiff",
        ORGANIZATION_PAYLOAD,
    )


def msat_web_site(stg_web: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The set of web sites of each organisation."""
    return vault.load_multi_active(
        stg_web, target, "hub_organization_hk", "web_site", "web_site_hashdiff"
    )


def lsat_grant_request_organization(
    stg_org: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """Validity of application-organisation links; vanished links stay open."""
    return vault.load_effectivity(
        stg_org,
        target,
        "link_grant_request_organization_hk",
        "hub_grant_request_hk",
        "org_with_role_key",
    )


def lsat_grant_request_organization_closing(stg_org_by_load: DataFrame) -> DataFrame:
    """Validity of application-organisation links with end-dating.

    ``stg_org_by_load`` is the registry stage of every load with a sortable
    ``_load`` column naming the load each row was staged in.
    """
    return vault.effectivity_history(
        stg_org_by_load,
        "link_grant_request_organization_hk",
        "hub_grant_request_hk",
        "org_with_role_key",
        "_load",
    )


def lov_org_role(spark) -> DataFrame:
    """The two organisation roles: applicant and partner."""
    # Role codes with their Russian display names ("applicant", "partner").
    rows = [("APPLICANT", "Заявитель"), ("PARTNER", "Партнер")]
    return spark.createDataFrame(rows, "role_code string, role_name string")

