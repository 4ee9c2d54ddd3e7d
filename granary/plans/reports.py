"""Reports over the vault and the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.cleansing import clean_direction
from granary.operators.allocation import allocate_measures
from granary.operators.picks import latest_per_key
from granary.plans.marts import LDTS, REQUEST_HK, newest
from granary.plans.registry import log_matches
from granary.schemas import OPEN_END

TOTAL_TYPE = "decimal(25,2)"


def total(amount: Column | str) -> Column:
    """Sum of money in which a missing amount counts as nothing."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def grant_results(current: DataFrame, sat_project: DataFrame) -> DataFrame:
    """Applications, success rate and money by round, theme and region.

    Holds every subtotal: ``by_round``, ``by_theme`` and ``by_region`` tell by what a
    row is grouped.  Each application counts once, with its newest values.
    """
    requested = newest(sat_project, REQUEST_HK, ["money_req_grant"])
    won = F.when(F.col("winner"), F.col("money_req_grant"))
    rows = current.select(
        REQUEST_HK,
        F.struct("contest", "year").alias("round"),
        clean_direction("direction").alias("theme"),
        F.replace(F.col("region"), F.lit("ё"), F.lit("е")).alias("area"),
        "winner",
        won.alias("granted"),
    ).join(requested, REQUEST_HK, "left")
    decided = F.count("winner")
    winners = F.count_if("winner")
    grouped = rows.cube("round", "theme", "area").agg(
        (F.grouping("round") == 0).alias("by_round"),
        (F.grouping("theme") == 0).alias("by_theme"),
        (F.grouping("area") == 0).alias("by_region"),
        F.count(F.lit(1)).alias("applications"),
        decided.alias("decided"),
        winners.alias("winners"),
        F.when(decided > 0, winners / decided).alias("success_rate"),
        total("money_req_grant").alias("money_requested"),
        total("granted").alias("money_granted"),
        F.percentile("granted", F.lit(0.5)).alias("median_granted"),
    )
    return grouped.select(
        "by_round", "by_theme", "by_region",
        "round.contest", "round.year",
        F.col("theme").alias("direction"),
        F.col("area").alias("region"),
        "applications", "decided", "winners", "success_rate",
        "money_requested", "money_granted", "median_granted",
    )


def _by_month(sat: DataFrame, columns: list[str], last_month: Column) -> DataFrame:
    """The satellite's newest values at every month's end from their load on."""
    month = F.last_day(F.col(LDTS).cast("date"))
    loaded = latest_per_key(
        sat.withColumn("month", month), [REQUEST_HK, "month"], LDTS, columns, columns
    )
    following = F.lead("month").over(Window.partitionBy(REQUEST_HK).orderBy("month"))
    until = F.coalesce(F.last_day(F.add_months(following, -1)), last_month)
    months = F.sequence(F.trunc("month", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    return (
        loaded.withColumn("until", until)
        .withColumn("month_end", F.explode(F.transform(months, lambda m: F.last_day(m))))
        .select(REQUEST_HK, "month_end", *columns)
    )


def status_by_month(
    snapshot: DataFrame, hub: DataFrame, sat_project: DataFrame, sat_result: DataFrame
) -> DataFrame:
    """Every application as it was known at each month's end.

    Months run from that of the first file to that of the last, whether or not a
    file arrived in them.
    """
    last = snapshot.agg(F.max("file_time").cast("date")).first()[0]
    last_month = F.last_day(F.lit(last).cast("date"))
    known = _by_month(hub.withColumn("known", F.lit(True)), ["known"], last_month)
    project = _by_month(
        sat_project, ["date_req", "money_req_grant", "cofunding", "total_money"], last_month
    )
    result = _by_month(sat_result, ["winner", "rate", "money_granted"], last_month)
    keys = [REQUEST_HK, "month_end"]
    return known.join(project, keys, "left").join(result, keys, "left").select(
        "month_end", REQUEST_HK, "date_req", "money_req_grant", "cofunding", "total_money",
        "winner", "rate", "money_granted",
    )


def reconcile_facts(
    hub: DataFrame,
    sat_project: DataFrame,
    sat_large_attr: DataFrame,
    labels: DataFrame,
    fact: DataFrame,
    audience_fact: DataFrame,
) -> DataFrame:
    """Applications whose budget a fact table does not count exactly once.

    ``fact_rows`` above 1 means several organisations, regions or themes,
    ``label_rows`` 0 a text without a label row, and more than 1 a text that several
    label rows hold.  ``rounding_gap`` is what rounding the shares gains or loses.
    """
    own = newest(sat_project, REQUEST_HK, ["total_money"]).withColumnRenamed("total_money", "own")
    in_fact = fact.groupBy(REQUEST_HK).agg(
        total("total_money").alias("fact_total"), F.count(F.lit(1)).alias("fact_rows")
    )
    in_audience = audience_fact.groupBy(REQUEST_HK).agg(
        total("total_money_allocated").alias("audience_total")
    )
    label_rows = (
        labels.distinct()
        .groupBy(F.sha2(F.coalesce("target_groups", F.lit("")), 256).alias("text"))
        .agg(F.count(F.lit(1)).alias("label_rows"))
    )
    texts = newest(sat_large_attr, REQUEST_HK, ["target_groups"]).select(
        REQUEST_HK, F.sha2("target_groups", 256).alias("text")
    )
    money = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL_TYPE).alias(name)
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    compared = (
        hub.select(REQUEST_HK)
        .join(own, REQUEST_HK, "left")
        .join(in_fact, REQUEST_HK, "left")
        .join(in_audience, REQUEST_HK, "left")
        .join(texts.join(label_rows, "text"), REQUEST_HK, "left")
        .withColumnRenamed("own", "own_total")
        .select(
            REQUEST_HK, money("own_total"), money("fact_total"), money("audience_total"),
            number("fact_rows"), number("label_rows"),
        )
    )
    gap = F.col("audience_total") - F.col("fact_total") * F.col("label_rows")
    return compared.where(
        "fact_total != own_total OR audience_total != own_total"
    ).withColumn("rounding_gap", gap.cast(TOTAL_TYPE))


def audience_funding(
    hub: DataFrame,
    sat_project: DataFrame,
    sat_result: DataFrame,
    sat_large_attr: DataFrame,
    text_categories: DataFrame,
    dim_categories: DataFrame,
) -> DataFrame:
    """Money requested and granted by audience category and year of application.

    Money is split across the categories of an application's text; without a stored
    text it goes whole to category NULL.
    """
    text = F.sha2("target_groups", 256)
    requests = (
        hub.select(REQUEST_HK)
        .join(newest(sat_project, REQUEST_HK, ["date_req", "money_req_grant"]), REQUEST_HK, "left")
        .join(newest(sat_result, REQUEST_HK, ["winner", "money_granted"]), REQUEST_HK, "left")
        .join(newest(sat_large_attr, REQUEST_HK, ["target_groups"]), REQUEST_HK, "left")
        .withColumn("text", text)
        .drop("target_groups")
    )
    categories = text_categories.select(text.alias("text"), "audience_category_id", "allocation_weight")
    shared = requests.join(categories, "text", "left").withColumn(
        "allocation_weight", F.coalesce("allocation_weight", F.lit(1).cast("decimal(21,20)"))
    )
    shared = allocate_measures(shared, ["money_req_grant", "money_granted"], "allocation_weight")
    names = dim_categories.select(
        F.col("category_id").cast("int").alias("audience_category_id"), "category_name"
    )
    return (
        shared.groupBy(F.year("date_req").alias("request_year"), "audience_category_id")
        .agg(
            F.count_distinct(REQUEST_HK).alias("applications"),
            F.count_distinct(F.when(F.col("winner"), F.col(REQUEST_HK))).alias("winners"),
            total("money_req_grant_allocated").alias("money_requested"),
            total("money_granted_allocated").alias("money_granted"),
        )
        .join(names, "audience_category_id", "left")
        .select(
            "request_year", "audience_category_id", "category_name",
            "applications", "winners", "money_requested", "money_granted",
        )
    )


def _comparable(text: str) -> Column:
    """A name or address without differences of case, quotation marks and spacing."""
    plain = F.regexp_replace(F.upper(text), "[«»„“”]", '"')
    spaced = F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def recover_applicants(applications: DataFrame, log: DataFrame, registry: DataFrame) -> DataFrame:
    """Applicants that no successful lookup matches, with their record by name and address.

    ``recovered_inn`` is set only if all matching records have the same tax number.
    """
    identifiers = ["inn", "ogrn"]
    resolved = (
        log_matches(applications, log.where("status = 'success'")).select(*identifiers).distinct()
    )
    applicants = applications.select("org", "address", *identifiers).distinct()
    same_pair = [applicants[c].eqNullSafe(resolved[c]) for c in identifiers]
    unresolved = applicants.join(resolved, same_pair[0] & same_pair[1], "left_anti")
    records = registry.select(
        F.explode(F.array("data.name.short_with_opf", "data.name.full_with_opf")).alias("name"),
        _comparable("data.address.value").alias("at"),
        F.col("data.inn").alias("found_inn"),
        F.col("data.ogrn").alias("found_ogrn"),
    )
    records = records.withColumn("name", _comparable("name")).where("name IS NOT NULL").distinct()
    found = (
        unresolved.select("org", "address")
        .distinct()
        .withColumns({"name": _comparable("org"), "at": _comparable("address")})
        .join(records, ["name", "at"])
        .groupBy(F.col("org").alias("found_org"), F.col("address").alias("found_address"))
        .agg(
            F.count_distinct("found_inn").alias("n"),
            F.min("found_inn").alias("one_inn"),
            F.min(F.when(F.col("found_inn").isNotNull(), F.col("found_ogrn"))).alias("one_ogrn"),
        )
    )
    only = F.col("n") == 1
    return unresolved.join(
        found, (F.col("org") == F.col("found_org")) & (F.col("address") == F.col("found_address")), "left"
    ).select(
        "org", "address", *identifiers,
        F.coalesce("n", F.lit(0)).cast("long").alias("candidates"),
        F.when(only, F.col("one_inn")).alias("recovered_inn"),
        F.when(only, F.col("one_ogrn")).alias("recovered_ogrn"),
    )


def applicant_portfolio(
    periods: DataFrame,
    link: DataFrame,
    hub_organization: DataFrame,
    sat_organization: DataFrame,
    sat_project: DataFrame,
    sat_result: DataFrame,
) -> DataFrame:
    """Every organisation's present applications, wins and money, and those it lost.

    ``periods`` are the stored validity periods of application-organisation links with
    the load that wrote them; a link is open if its newest period is.
    """
    link_hk = "link_grant_request_organization_hk"
    newest_end = F.max_by("end_date", "_load")
    is_open = periods.groupBy(link_hk).agg(
        (newest_end == F.lit(OPEN_END).cast("timestamp_ntz")).alias("open")
    )
    held = (
        link.select(link_hk, REQUEST_HK, "hub_organization_hk")
        .join(is_open, link_hk)
        .groupBy("hub_organization_hk", REQUEST_HK)
        .agg(F.max("open").alias("open"))
        .join(newest(sat_project, REQUEST_HK, ["money_req_grant"]), REQUEST_HK, "left")
        .join(newest(sat_result, REQUEST_HK, ["winner", "money_granted"]), REQUEST_HK, "left")
    )
    present = lambda amount: total(F.when(F.col("open"), F.col(amount)))
    summed = held.groupBy("hub_organization_hk").agg(
        F.count_if("open").alias("applications"),
        F.count_if(F.col("open") & F.col("winner")).alias("winners"),
        present("money_req_grant").alias("money_requested"),
        present("money_granted").alias("money_granted"),
        F.count_if(~F.col("open")).alias("lost_applications"),
    )
    names = newest(sat_organization, "hub_organization_hk", ["company_name"])
    return (
        summed.join(hub_organization.select("hub_organization_hk", "inn"), "hub_organization_hk", "left")
        .join(names, "hub_organization_hk", "left")
        .select(
            "hub_organization_hk", "inn", "company_name", "applications", "winners",
            "money_requested", "money_granted", "lost_applications",
        )
    )
