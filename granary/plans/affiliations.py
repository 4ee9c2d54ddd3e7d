"""Groups of applicants that share a web site or an address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.components import connected_components
from granary.plans.marts import newest
from granary.plans.reports import total

ORGANIZATION_HK = "hub_organization_hk"
ADDRESS = ["region", "city_or_settlement", "street", "house"]


def _sites(web_sites: DataFrame) -> DataFrame:
    """Every site an organisation names, without scheme, ``www.`` and closing slashes."""
    part = F.explode(F.split(F.lower("web_site"), r"(?U)[\s,;]+")).alias("site")
    site = F.regexp_replace(F.regexp_replace("site", r"^(https?://)?(www\.)?", ""), "/+$", "")
    return (
        web_sites.select(ORGANIZATION_HK, part)
        .select(ORGANIZATION_HK, site.alias("site"))
        .where("site != ''")
        .select(ORGANIZATION_HK, F.concat(F.lit("site\n"), "site").alias("mark"))
    )


def _addresses(organizations: DataFrame) -> DataFrame:
    """Whole addresses; those that lack a part are left out."""
    parts = [F.trim(F.upper(c)) for c in ADDRESS]
    filled = [F.when(p != "", p) for p in parts]
    mark = F.concat(F.lit("address"), *[x for p in filled for x in (F.lit("\n"), p)])
    return organizations.select(ORGANIZATION_HK, mark.alias("mark")).where("mark IS NOT NULL")


def affiliated_applicants(
    hub_organization: DataFrame,
    sat_organization: DataFrame,
    web_sites: DataFrame,
    portfolio: DataFrame,
) -> DataFrame:
    """Organisations joined by a chain of shared sites and addresses, with their grants.

    Each organisation is linked to the first one with the same site or address, not
    to all of them, so a site that very many share adds one link for each.
    """
    current = newest(sat_organization, ORGANIZATION_HK, ["company_name", *ADDRESS])
    marks = (
        _sites(web_sites)
        .union(_addresses(current))
        .join(hub_organization.select(ORGANIZATION_HK), ORGANIZATION_HK, "left_semi")
        .select(ORGANIZATION_HK, F.sha2("mark", 256).alias("mark"))
        .distinct()
    )
    first = marks.groupBy("mark").agg(
        F.min(ORGANIZATION_HK).alias("first"), F.count(F.lit(1)).alias("n")
    )
    links = marks.join(first.where("n > 1").drop("n"), "mark")
    groups = connected_components(links, ORGANIZATION_HK, "first").select(
        F.col("node").alias(ORGANIZATION_HK), F.col("component").alias("group_key")
    )
    members = (
        groups.join(current.select(ORGANIZATION_HK, "company_name"), ORGANIZATION_HK, "left")
        .join(portfolio.select(ORGANIZATION_HK, "money_granted"), ORGANIZATION_HK, "left")
        .withColumn("money_granted", F.coalesce("money_granted", F.lit(0)).cast("decimal(25,2)"))
    )
    sums = members.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("group_size"), total("money_granted").alias("group_money_granted")
    )
    return members.join(sums, "group_key").select(
        ORGANIZATION_HK, "group_key", "group_size", "company_name", "money_granted", "group_money_granted"
    )
