"""Registry side: matching applications to lookups, pending identifiers,
registry resolution and the two registry views and stages.

Matching rules between an application's submitted ``(inn, ogrn)`` and a log
row: (1) both submitted ids equal the log's submitted ids; (2) the INN equals
the resolved INN; (3) the OGRN equals the resolved OGRN (for the views, only
on a successful lookup).  Equality is exact and NULL never matches.

Matching runs on the distinct identifier pairs, which are few next to the
application rows; the applications then meet the matches in one equi-join
on the pair (NULL-safe), so the big side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.cleansing import clean_identifier
from granary.functions.replies import (
    REPLY_FIELDS,
    extract_address,
    extract_company_name,
    first_candidate,
)
from granary.operators.matching import JoinRule, match_any_key
from granary.operators.vault import stage
from granary.schemas import OPEN_END

LDTS = "load_datetime"
SRC = "record_source"
APPLICANT = "APPLICANT"

# Longest submitted identifiers the lookup log can hold.
LOG_INN_LIMIT = 12
LOG_OGRN_LIMIT = 20

ORGANIZATION_PAYLOAD = ["ogrn", *REPLY_FIELDS]

DEFAULT_QUOTA = 1000

# Application columns the registry views read.
MATCH_COLUMNS = ["req_num", "inn", "ogrn", "web_site", SRC, LDTS]
DEFAULT_SOURCE = "org_registry_api"


def _view_rules() -> list[JoinRule]:
    return [
        JoinRule([("inn", "old_inn"), ("ogrn", "old_ogrn")]),
        JoinRule([("inn", "resolved_inn")]),
        JoinRule([("ogrn", "resolved_ogrn")], F.col("status") == F.lit("success")),
    ]


def _pending_rules() -> list[JoinRule]:
    return [
        JoinRule([("inn", "old_inn"), ("ogrn", "old_ogrn")]),
        JoinRule([("inn", "resolved_inn")]),
        JoinRule([("ogrn", "resolved_ogrn")]),
    ]


def _pairs(apps: DataFrame) -> DataFrame:
    return apps.select("inn", "ogrn").distinct()


def _join_pairs(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Join rows to pair-level matches on (inn, ogrn), NULL-safe."""
    m = matches.withColumnRenamed("inn", "_m_inn").withColumnRenamed("ogrn", "_m_ogrn")
    cond = rows["inn"].eqNullSafe(m["_m_inn"]) & rows["ogrn"].eqNullSafe(m["_m_ogrn"])
    return rows.join(m, cond).drop("_m_inn", "_m_ogrn")


def parse_registry_replies(log: DataFrame) -> DataFrame:
    """Company name and address fields of each log row's stored reply."""
    parsed = log.select("id", first_candidate("response").alias("_first"))
    return parsed.select("id", *[c.alias(n) for n, c in _fields("_first").items()])


def _fields(first_col: str) -> dict[str, Column]:
    first = F.col(first_col)
    return {"company_name": extract_company_name(first), **extract_address(first)}


def log_matches(apps: DataFrame, log: DataFrame) -> DataFrame:
    """Pair-level matches for the views: (inn, ogrn) with each matching log
    row's id, resolved ids, parsed reply, audit and first rule."""
    log_side = log.select(
        F.col("id").alias("log_id"),
        "old_inn",
        "old_ogrn",
        "resolved_inn",
        "resolved_ogrn",
        "status",
        F.col(SRC).alias("_log_src"),
        F.col(LDTS).alias("_log_ldts"),
        first_candidate("response").alias("_first"),
    )
    m = match_any_key(_pairs(apps), log_side, _view_rules())
    return m.select(
        "inn",
        "ogrn",
        "log_id",
        "resolved_inn",
        "resolved_ogrn",
        "_log_src",
        "_log_ldts",
        "first_rule",
        *[c.alias(n) for n, c in _fields("_first").items()],
    )


def match_applications_to_log(
    apps: DataFrame, log: DataFrame, pairs_from: DataFrame | None = None
) -> DataFrame:
    """Every (application row, matching log row) pair with the first rule.

    ``apps`` holds application rows (at least ``record_source``, ``req_num``,
    ``inn`` and ``ogrn``), one per distinct row of a file.  ``pairs_from``
    is any table with the same (inn, ogrn) pairs, such as the raw snapshot,
    so the rule joins need not wait for the deduplication of ``apps``.
    """
    # Without an identifier no rule can match; such rows would all meet in one task.
    rows = apps.select(SRC, "req_num", "inn", "ogrn").where("inn IS NOT NULL OR ogrn IS NOT NULL")
    joined = _join_pairs(rows, log_matches(rows if pairs_from is None else pairs_from, log))
    return joined.select(
        F.col(SRC).alias("source_file"),
        "req_num",
        "inn",
        "ogrn",
        "log_id",
        F.col("first_rule").cast("int").alias("first_rule"),
    )


def registry_matches(
    apps: DataFrame, log: DataFrame, pairs_from: DataFrame | None = None
) -> DataFrame:
    """Application rows joined to their matching log rows (internal form).

    Keeps the application's load (``_app_src``, ``_app_ldts``) so that
    per-load consumers can split the rows again.  ``pairs_from`` is as in
    ``match_applications_to_log``.
    """
    # Without an identifier no rule can match; such rows would all meet in one task.
    rows = apps.select(*MATCH_COLUMNS).where("inn IS NOT NULL OR ogrn IS NOT NULL")
    joined = _join_pairs(rows, log_matches(rows if pairs_from is None else pairs_from, log))
    return joined.select(
        "req_num",
        "web_site",
        F.col("resolved_inn"),
        F.col("resolved_ogrn"),
        *REPLY_FIELDS,
        "_log_src",
        F.greatest(F.col(LDTS), F.col("_log_ldts")).alias("_later_ldts"),
        F.col(SRC).alias("_app_src"),
        F.col(LDTS).alias("_app_ldts"),
    )


def touched_lookups(log: DataFrame, new_apps: DataFrame, new_log: DataFrame) -> DataFrame:
    """Lookups of every organisation that new applications or new lookups resolve to."""
    keys = ["old_inn", "old_ogrn", "resolved_inn", "resolved_ogrn", "status"]
    pairs = _pairs(new_apps).where("inn IS NOT NULL OR ogrn IS NOT NULL")
    matched = match_any_key(pairs, log.select(*keys), _view_rules()).select("resolved_inn")
    touched = matched.union(new_log.select("resolved_inn")).where("resolved_inn IS NOT NULL").distinct()
    return log.join(touched, "resolved_inn", "left_semi").select(log.columns)


def resolutions(apps: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct submitted pairs with the resolved tax number and load time of each matching lookup."""
    keys = ["old_inn", "old_ogrn", "resolved_inn", "resolved_ogrn", "status", LDTS]
    pairs = _pairs(apps).where("inn IS NOT NULL OR ogrn IS NOT NULL")
    return match_any_key(pairs, log.select(*keys), _view_rules()).select("inn", "ogrn", "resolved_inn", LDTS)


def v_registry_org_info(matches: DataFrame, with_load: bool = False) -> DataFrame:
    """Registry view: resolved ids, applicant role, company name and address.

    Source is the log row's; load time is the later of the two rows'.
    ``matches`` comes from ``registry_matches``.  With ``with_load`` a
    sortable ``_load`` column names the application load of each row.
    """
    extra = (
        [F.struct(F.col("_app_ldts").alias("t"), F.col("_app_src").alias("s")).alias("_load")]
        if with_load
        else []
    )
    return matches.select(
        "req_num",
        F.col("resolved_inn").alias("inn"),
        F.col("resolved_ogrn").alias("ogrn"),
        F.lit(APPLICANT).alias("role_code"),
        *REPLY_FIELDS,
        F.col("_log_src").alias(SRC),
        F.col("_later_ldts").alias(LDTS),
        *extra,
    )


def v_org_web_site(matches: DataFrame) -> DataFrame:
    """Web-site view: applications with a site, with the resolved INN.

    Source is the application's; load time is the later of the two rows'.
    """
    return matches.where(F.col("web_site").isNotNull()).select(
        "req_num",
        F.col("resolved_inn").alias("inn"),
        "web_site",
        F.col("_app_src").alias(SRC),
        F.col("_later_ldts").alias(LDTS),
    )


def stg_registry_org_info(view: DataFrame) -> DataFrame:
    """Registry stage: role key, validity times and organisation hash keys."""
    return stage(
        view,
        derived={
            "org_with_role_key": F.concat(F.col("inn"), F.lit("_"), F.col("role_code")),
            "start_date": F.col(LDTS),
            "effective_from": F.col(LDTS),
            "end_date": F.lit(OPEN_END).cast("timestamp_ntz"),
        },
        keys={
            "hub_grant_request_hk": ["req_num"],
            "hub_organization_hk": ["inn"],
            "link_grant_request_organization_hk": ["inn", "req_num", "role_code"],
        },
        hashdiffs={"organization_hashdiff": ORGANIZATION_PAYLOAD},
    )


def stg_org_web_site(view: DataFrame) -> DataFrame:
    """Web-site stage: request and organisation keys and the site hashdiff."""
    return stage(
        view,
        keys={"hub_grant_request_hk": ["req_num"], "hub_organization_hk": ["inn"]},
        hashdiffs={"web_site_hashdiff": ["web_site"]},
    )


def pending_lookups(
    apps: DataFrame, log: DataFrame, skip_resolved: bool = False
) -> DataFrame:
    """Distinct submitted (inn, ogrn) pairs that still need a registry lookup.

    A pair is pending when no log row matches it (any status) or some
    matching row is an error, even after a later success; with
    ``skip_resolved`` a pair with any successful match is left out.  Pairs
    too long for the log are not candidates.
    """
    pairs = _pairs(apps).where(
        (F.col("inn").isNull() | (F.length("inn") <= LOG_INN_LIMIT))
        & (F.col("ogrn").isNull() | (F.length("ogrn") <= LOG_OGRN_LIMIT))
    )
    log_side = log.select("old_inn", "old_ogrn", "resolved_inn", "resolved_ogrn", "status")
    seen = (
        match_any_key(pairs, log_side, _pending_rules())
        .groupBy(F.col("inn").alias("_s_inn"), F.col("ogrn").alias("_s_ogrn"))
        .agg(
            F.max(F.col("status") == "error").alias("_has_error"),
            F.max(F.col("status") == "success").alias("_has_success"),
        )
    )
    cond = pairs["inn"].eqNullSafe(seen["_s_inn"]) & pairs["ogrn"].eqNullSafe(
        seen["_s_ogrn"]
    )
    flagged = pairs.join(seen, cond, "left")
    keep = F.col("_has_error").isNull() | F.col("_has_error")
    if skip_resolved:
        keep = keep & ~F.coalesce(F.col("_has_success"), F.lit(False))
    return flagged.where(keep).select("inn", "ogrn")


def next_lookup_batch(pending: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """First ``quota`` pending pairs by (inn, ogrn), NULLs last, ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k, so at most ``quota``
    rows ever reach the final single-partition numbering.
    """
    order = [F.col("inn").asc_nulls_last(), F.col("ogrn").asc_nulls_last()]
    top = pending.orderBy(*order).limit(quota)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "inn",
        "ogrn",
    )


def _candidates(registry: DataFrame, ids: DataFrame, field: str) -> DataFrame:
    """Registry candidates per identifier, ordered by entry id."""
    keyed = registry.select(
        F.col(f"data.{field}").alias("_id"), "entry_id", "value", "data"
    ).join(ids, "_id", "left_semi")
    return keyed.groupBy("_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("entry_id", "value", "data"))).alias(
            "_cands"
        ),
    )


def resolve_organizations(
    pairs: DataFrame, registry: DataFrame, failures: DataFrame | None = None
) -> DataFrame:
    """Resolve identifier pairs against a registry extract and classify them.

    Each id is stripped; empty, NULL or over 300 characters is unusable.
    The OGRN is tried first when usable and not failed; if it finds nothing,
    is unusable or failed, the INN is tried.  One candidate is ``success``
    (ids taken from it), several ``multiple_found``, none ``not_found``; a
    failed INN lookup is ``error`` with its lowest message.  ``response``
    lists the candidates as JSON ``[{value, data}]`` by entry id.
    """
    ids = pairs.select(
        "inn",
        "ogrn",
        clean_identifier("inn").alias("_c_inn"),
        clean_identifier("ogrn").alias("_c_ogrn"),
    )
    wanted = (
        ids.select(F.col("_c_inn").alias("_id"))
        .unionByName(ids.select(F.col("_c_ogrn").alias("_id")))
        .where(F.col("_id").isNotNull())
        .distinct()
    )
    by_ogrn = _candidates(registry, wanted, "ogrn")
    by_inn = _candidates(registry, wanted, "inn")
    if failures is None:
        failed = wanted.limit(0).select("_id", F.lit(None).cast("string").alias("_msg"))
    else:
        failed = failures.groupBy(F.col("query").alias("_id")).agg(
            F.min("message").alias("_msg")
        )

    def attach(df: DataFrame, table: DataFrame, key: str, prefix: str) -> DataFrame:
        renamed = table.select(
            F.col("_id").alias(key), *[F.col(c).alias(prefix + c) for c in table.columns if c != "_id"]
        )
        return df.join(renamed, key, "left")

    r = attach(ids, by_ogrn, "_c_ogrn", "o")
    r = attach(r, failed, "_c_ogrn", "of")
    r = attach(r, by_inn, "_c_inn", "i")
    r = attach(r, failed, "_c_inn", "if")

    use_ogrn = (
        F.col("_c_ogrn").isNotNull()
        & F.col("of_msg").isNull()
        & (F.coalesce(F.col("o_n"), F.lit(0)) > 0)
    )
    n_inn = F.coalesce(F.col("i_n"), F.lit(0))
    status = (
        F.when(use_ogrn, F.when(F.col("o_n") == 1, "success").otherwise("multiple_found"))
        .when(F.col("_c_inn").isNull(), "not_found")
        .when(F.col("if_msg").isNotNull(), "error")
        .when(n_inn == 1, "success")
        .when(n_inn > 1, "multiple_found")
        .otherwise("not_found")
    )
    cands = F.when(use_ogrn, F.col("o_cands")).otherwise(F.col("i_cands"))
    r = r.select("inn", "ogrn", status.alias("status"), cands.alias("_cands"), "if_msg")
    success = F.col("status") == "success"
    listed = F.col("status").isin("success", "multiple_found")
    reply = F.to_json(
        F.transform("_cands", lambda c: F.struct(c["value"].alias("value"), c["data"].alias("data"))),
        {"ignoreNullFields": "false"},
    )
    return r.select(
        F.col("inn").alias("old_inn"),
        F.col("ogrn").alias("old_ogrn"),
        F.when(success, F.col("_cands")[0]["data"]["inn"]).alias("resolved_inn"),
        F.when(success, F.col("_cands")[0]["data"]["ogrn"]).alias("resolved_ogrn"),
        F.when(listed, F.size("_cands")).otherwise(0).cast("int").alias("organizations_count"),
        F.when(listed, reply)
        .when(F.col("status") == "not_found", F.lit("[]"))
        .alias("response"),
        "status",
        F.when(F.col("status") == "error", F.col("if_msg")).alias("error"),
    )
