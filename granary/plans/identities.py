"""The registry organisation behind every applicant and partner.

A tax number that the registry knows decides.  Where it is missing or wrong, the name
and address do, even if typed with slips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.config import materialize
from granary.functions.cleansing import strip_identifier
from granary.operators.near_strings import near_strings
from granary.operators.setops import union_all
from granary.operators.vault import LDTS, SRC, load_link, stage
from granary.plans.registry import APPLICANT

PARTNER = "PARTNER"
LINK = "link_grant_request_organization_hk"


def comparable(text: Column | str) -> Column:
    """Letters and digits in upper case, one space between runs; '' for NULL."""
    plain = F.translate(F.upper(text), "Ё", "Е")
    return F.coalesce(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def registry_names(registry: DataFrame) -> DataFrame:
    """``(found_inn, found_name, found_at)``: both names of each record with a number."""
    return (
        registry.where("data.inn IS NOT NULL")
        .select(
            F.col("data.inn").alias("found_inn"),
            F.explode(F.array("data.name.short_with_opf", "data.name.full_with_opf")).alias("name"),
            comparable("data.address.value").alias("found_at"),
        )
        .select("found_inn", comparable("name").alias("found_name"), "found_at")
        .where("found_name != ''")
        .distinct()
    )


def organizations_by_name(wanted: DataFrame, registry: DataFrame) -> DataFrame:
    """``(known_as, at, near_inns, name_inn)`` for each name and address with a record near.

    An address leaves few records to compare names with.  A missing one fits any, so only
    names without an address, or of records without one, are searched among all names.
    """
    records = materialize(registry_names(registry))
    text = lambda table, column: table.select(F.col(column).alias("text")).where("text != ''")

    def by_name(wanted: DataFrame, records: DataFrame) -> DataFrame:
        names = near_strings(text(wanted, "known_as"), text(records, "found_name"))
        names = names.withColumnsRenamed({"left": "known_as", "right": "found_name"})
        return wanted.join(names, "known_as").join(records, "found_name")

    placed, unplaced = wanted.where("at != '' AND known_as != ''"), wanted.where("at = ''")
    places = near_strings(text(placed, "at"), text(records, "found_at")).select(
        F.col("left").alias("at"), F.col("right").alias("found_at")
    )
    by_place = placed.join(places, "at").join(records, "found_at")
    edits = F.levenshtein("known_as", "found_name", 2)
    columns = ["known_as", "at", "found_inn", "edits"]
    found = union_all(
        by_place.withColumn("edits", edits).where("edits >= 0").select(*columns),
        by_name(unplaced, records).select(*columns),
        by_name(placed, records.where("found_at = ''")).select(*columns),
    )
    key = ["known_as", "at"]
    nearest = F.min(F.struct("edits", "inns", "one_inn"))
    return (
        found.groupBy(*key, "found_inn").agg(F.min("edits").alias("edits"))
        .groupBy(*key, "edits").agg(F.count(F.lit(1)).alias("inns"), F.min("found_inn").alias("one_inn"))
        .groupBy(*key).agg(F.sum("inns").alias("near_inns"), nearest.alias("nearest"))
        .select(*key, "near_inns", F.when(F.col("nearest.inns") == 1, F.col("nearest.one_inn")).alias("name_inn"))
    )


def identify_organizations(applications: DataFrame, partners: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct applicant and partner as typed, with its organisation by number and by name.

    ``near_inns`` counts the organisations whose name and address are at most two edits
    away; ``name_inn`` is the one with the nearest name, NULL if several are equally near.
    """
    typed = (
        applications.select(F.lit(APPLICANT).alias("role_code"), F.col("org").alias("name"), "inn", "address")
        .union(partners.select(F.lit(PARTNER), "partner_name", "partner_inn", "partner_address"))
        .distinct()
    )
    # Rows without a number get keys of their own, so they do not meet in one task.
    number = F.coalesce(strip_identifier("inn"), F.concat(F.lit("no number "), F.xxhash64("name", "address")))
    typed = materialize(
        typed.withColumns({"known_as": comparable("name"), "at": comparable("address"), "number": number})
    )
    numbers = registry.select(F.col("data.inn").alias("number"), F.col("data.inn").alias("number_inn"))
    by_name = organizations_by_name(typed.select("known_as", "at").distinct(), registry)
    return (
        typed.join(numbers.where("number IS NOT NULL").distinct(), "number", "left")
        .join(by_name, ["known_as", "at"], "left")
        .select(
            "role_code", "name", "inn", "address", "number_inn",
            F.coalesce("near_inns", F.lit(0)).cast("long").alias("near_inns"),
            "name_inn",
            F.coalesce("number_inn", "name_inn").alias("resolved_inn"),
        )
    )


def partner_lines(partners: DataFrame, applications: DataFrame, identities: DataFrame) -> DataFrame:
    """Each partner line with its organisation (``inn``) and whether its application is known."""
    found = identities.where(F.col("role_code") == PARTNER).select("name", "inn", "address", "resolved_inn")
    same = [
        partners[f"partner_{column}"].eqNullSafe(found[column]) for column in ("name", "inn", "address")
    ]
    lines = partners.join(found, same, "left").select(
        "line_id",
        strip_identifier("req_num").alias("req_num"),
        F.col("resolved_inn").alias("inn"),
        F.lit(PARTNER).alias("role_code"),
        F.col("source_file").alias(SRC),
        F.col("file_time").cast("timestamp_ntz").alias(LDTS),
    )
    known = applications.select(strip_identifier("req_num").alias("known_num")).where("known_num != ''").distinct()
    return lines.join(known, lines.req_num == known.known_num, "left").select(
        lines["*"], F.col("known_num").isNotNull().alias("known_application")
    )


def partner_links(lines: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """New links between applications and their partners, as in the applicants' link table."""
    staged = stage(
        lines.where("known_application AND inn IS NOT NULL"),
        keys={
            "hub_grant_request_hk": ["req_num"],
            "hub_organization_hk": ["inn"],
            LINK: ["inn", "req_num", "role_code"],
        },
    )
    return load_link(staged, target, LINK, ["hub_grant_request_hk", "hub_organization_hk"], extra=["role_code"])


def name_precision(identities: DataFrame) -> DataFrame:
    """How often the organisation found by name is the one that a known number names."""
    both = identities.where("number_inn IS NOT NULL AND name_inn IS NOT NULL")
    right = F.count_if(F.col("number_inn") == F.col("name_inn"))
    return both.groupBy("role_code").agg(
        F.count(F.lit(1)).alias("found"), right.alias("right"), (right / F.count(F.lit(1))).alias("precision")
    )
