"""Identify applicants and partners, and link partners to their applications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from granary.plans import identities as ids
from granary.sources.sinks import sink_append, sink_replace, stored_table


def link_partners(applications: DataFrame, partners: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Store every identity, new partner links and what could not be linked; return the identities.

    Tables under ``root``: ``identities``; ``link_grant_request_organization``, which only
    gains links; ``unlinked_partners``, lines without a known application or organisation;
    ``name_precision``.
    """
    spark = applications.sparkSession
    sink_replace(ids.identify_organizations(applications, partners, registry), f"{root}/identities")
    identities = spark.read.parquet(f"{root}/identities")
    lines = ids.partner_lines(partners, applications, identities)
    links = f"{root}/link_grant_request_organization"
    sink_append(ids.partner_links(lines, stored_table(spark, links)), links)
    sink_replace(lines.where("NOT known_application OR inn IS NULL"), f"{root}/unlinked_partners")
    sink_replace(ids.name_precision(identities), f"{root}/name_precision")
    return identities
