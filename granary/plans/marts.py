"""Star-schema marts: four dimensions, the audience dimension and two facts.

Marts are rebuilt whole on each run from the vault.  Every "current" value is
the newest satellite row per key, picked with an aggregate; the fact joins
all run on the request key, so Spark shuffles each side once by that key and
the chained joins reuse the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.allocation import allocate_measures
from granary.operators.picks import latest_per_key
from granary.operators.setops import add_default_member
from granary.plans.labels import OTHERS_ID, OTHERS_NAME

LDTS = "load_datetime"
REQUEST_HK = "hub_grant_request_hk"


def newest(sat: DataFrame, pk: str, columns: list[str]) -> DataFrame:
    """Newest row per key of a satellite (latest load time)."""
    return latest_per_key(sat, [pk], LDTS, columns, columns)


def current_dimension(
    hub: DataFrame, sat: DataFrame, key: str, columns: list[str], hub_columns: list[str] = ()
) -> DataFrame:
    """Each hub key with its newest satellite values; keys without any
    satellite row keep NULLs."""
    return hub.select(key, *hub_columns).join(newest(sat, key, columns), key, "left")


def dim_contest(hub: DataFrame) -> DataFrame:
    """Funding rounds with name and year, as first stored in the hub."""
    return hub.select("hub_contest_hk", "contest", "year")


def dim_direction(hub: DataFrame) -> DataFrame:
    """Cleaned project themes."""
    return hub.select("hub_direction_hk", "direction")


def dim_region(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Each territory code's current name, administrative code and level."""
    return current_dimension(hub, sat, "hub_region_hk", ["region", "okato", "level"])


_ORG_FIELDS = [
    "company_name",
    "region",
    "city_or_settlement_type",
    "city_or_settlement",
    "street",
    "house",
]


def dim_organization(hub: DataFrame, sat: DataFrame, fix_identifiers: bool = False) -> DataFrame:
    """Each resolved applicant's identifier, current name and address.

    By default the column named ``ogrn`` holds the hub's INN, as the
    published mart always did; with ``fix_identifiers`` the mart has ``inn``
    from the hub and ``ogrn`` from the newest satellite row.
    """
    joined = current_dimension(
        hub, sat, "hub_organization_hk", ["ogrn", *_ORG_FIELDS], ["inn"]
    )
    if fix_identifiers:
        return joined.select("hub_organization_hk", "inn", "ogrn", *_ORG_FIELDS)
    return joined.select(
        "hub_organization_hk", F.col("inn").alias("ogrn"), *_ORG_FIELDS
    )


def dim_audience_categories(categories: DataFrame) -> DataFrame:
    """The category list plus a catch-all member for texts with no category."""
    cols = ["category_id", "category_name", "category_description", "keywords"]
    others = categories.sparkSession.createDataFrame(
        [(OTHERS_ID, OTHERS_NAME, "", "")],
        "category_id bigint, category_name string, category_description string, "
        "keywords string",
    )
    return add_default_member(categories.select(*cols), others)


_PROJECT_VALUES = [
    "implem_start",
    "implem_end",
    "date_req",
    "money_req_grant",
    "cofunding",
    "total_money",
]
_RESULT_VALUES = ["rate", "winner", "money_granted"]

FACT_COLUMNS = [
    REQUEST_HK,
    "hub_organization_hk",
    "hub_region_hk",
    "hub_contest_hk",
    "hub_direction_hk",
    *_PROJECT_VALUES,
    *_RESULT_VALUES,
]


def fact_grant_request(
    hub: DataFrame,
    link_org: DataFrame,
    link_region: DataFrame,
    link_contest_direction: DataFrame,
    sat_project: DataFrame,
    sat_result: DataFrame,
) -> DataFrame:
    """Current dates, amounts, score and outcome of each application.

    One row per request and combination of its organisation, region and
    round-theme links (a missing link gives NULL keys), so a request that
    changed organisation appears once per organisation with full amounts.
    """
    project = newest(sat_project, REQUEST_HK, _PROJECT_VALUES)
    result = newest(sat_result, REQUEST_HK, _RESULT_VALUES)
    fact = (
        hub.select(REQUEST_HK)
        .join(link_org.select(REQUEST_HK, "hub_organization_hk"), REQUEST_HK, "left")
        .join(link_region.select(REQUEST_HK, "hub_region_hk"), REQUEST_HK, "left")
        .join(
            link_contest_direction.select(REQUEST_HK, "hub_contest_hk", "hub_direction_hk"),
            REQUEST_HK,
            "left",
        )
        .join(project, REQUEST_HK, "left")
        .join(result, REQUEST_HK, "left")
    )
    return fact.select(*FACT_COLUMNS)


_MEASURES = ["money_req_grant", "cofunding", "total_money", "money_granted"]


def fact_grant_request_audience(
    fact: DataFrame, sat_large_attr: DataFrame, text_categories: DataFrame
) -> DataFrame:
    """Each application's amounts split equally across the audience
    categories of its target-group text.

    ``text_categories`` comes from ``labels.text_categories``.  Requests whose
    newest text is NULL or has no label row drop out; a text under two ids
    counts twice.
    """
    # Texts meet on a SHA-256 fingerprint, so the shuffles carry 64 hex
    # characters per row instead of texts of up to 8000 characters.
    texts = newest(sat_large_attr, REQUEST_HK, ["target_groups"]).select(
        REQUEST_HK, F.sha2(F.col("target_groups"), 256).alias("_text")
    )
    labels = text_categories.select(
        F.sha2(F.col("target_groups"), 256).alias("_text"),
        "audience_category_id",
        "allocation_weight",
    )
    joined = fact.join(texts, REQUEST_HK).join(labels, "_text")
    allocated = allocate_measures(joined, _MEASURES, "allocation_weight")
    return allocated.select(
        REQUEST_HK,
        "hub_organization_hk",
        "hub_region_hk",
        "hub_contest_hk",
        "hub_direction_hk",
        "audience_category_id",
        "implem_start",
        "implem_end",
        "date_req",
        "rate",
        "winner",
        "allocation_weight",
        *[f"{m}_allocated" for m in _MEASURES],
    )
