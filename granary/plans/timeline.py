"""Every application's project, outcome and applicant, as periods without change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.hashing import hash_key
from granary.operators.periods import look_up_over_time, merge_histories, to_periods
from granary.operators.picks import pick_per_key
from granary.plans.marts import LDTS, REQUEST_HK
from granary.plans.registry import resolutions
from granary.schemas import BUSINESS_COLUMNS

PROJECT = ["implem_start", "implem_end", "money_req_grant", "total_money"]
RESULT = ["winner", "rate", "money_granted"]

# Rows of one application and load are ordered by all columns; those up to the
# identifiers settle which identifiers are picked.
_ORDER = BUSINESS_COLUMNS[: BUSINESS_COLUMNS.index("ogrn") + 1]


def _submitted(applications: DataFrame) -> DataFrame:
    """Periods of the identifiers each application was submitted with."""
    rows = applications.withColumn(REQUEST_HK, hash_key("req_num")).where(f"{REQUEST_HK} IS NOT NULL")
    by_load = pick_per_key(rows, [REQUEST_HK, LDTS], _ORDER, ["inn", "ogrn"])
    return to_periods(
        by_load.withColumnRenamed(LDTS, "valid_from"), [REQUEST_HK], ["inn", "ogrn"]
    )


def _resolved(applications: DataFrame, log: DataFrame) -> DataFrame:
    """Smallest tax number known for each submitted pair, by the time it became known."""
    by_load = (
        resolutions(applications, log)
        .where("resolved_inn IS NOT NULL")
        .groupBy("inn", "ogrn", F.col(LDTS).cast("timestamp_ntz").alias("valid_from"))
        .agg(F.min("resolved_inn").alias("resolved_inn"))
    )
    so_far = Window.partitionBy("inn", "ogrn").orderBy("valid_from")
    return by_load.withColumn("resolved_inn", F.min("resolved_inn").over(so_far))


def application_timeline(
    applications: DataFrame,
    log: DataFrame,
    sat_project: DataFrame,
    sat_result: DataFrame,
    sat_organization: DataFrame,
) -> DataFrame:
    """The state of every application at any moment since its first load.

    Values are those known by then.  The periods of an application leave no gap, do not
    overlap, and differ from their neighbours.
    """
    submitted = _submitted(applications)
    has_identifier = "inn IS NOT NULL OR ogrn IS NOT NULL"
    looked_up = look_up_over_time(
        submitted.where(has_identifier), _resolved(applications, log), ["inn", "ogrn"], ["resolved_inn"]
    )
    applicants = looked_up.select(REQUEST_HK, "valid_from", "valid_to", F.col("resolved_inn").alias("inn"))
    names = sat_organization.select(
        "hub_organization_hk", F.col(LDTS).alias("valid_from"), "company_name"
    )
    named = look_up_over_time(
        applicants.where("inn IS NOT NULL").withColumn("hub_organization_hk", hash_key("inn")),
        names,
        ["hub_organization_hk"],
        ["company_name"],
    )
    # Applications without a known applicant meet no other table, so they cannot crowd one task.
    unknown = applicants.where("inn IS NULL").unionByName(
        submitted.where(f"NOT ({has_identifier})").select(REQUEST_HK, "valid_from", "valid_to", "inn")
    )
    applicant = named.drop("hub_organization_hk").unionByName(unknown, allowMissingColumns=True)
    since = lambda sat: sat.withColumnRenamed(LDTS, "valid_from")
    return merge_histories(
        [
            (since(sat_project), PROJECT),
            (since(sat_result), RESULT),
            (applicant, ["inn", "company_name"]),
        ],
        REQUEST_HK,
    )
